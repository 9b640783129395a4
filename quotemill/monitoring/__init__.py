"""Model monitoring: hyperparameter searches, predictions versus actual price moves, and input drift."""
