"""Analyses of the price panel: market overviews, per-coin indicators and relationships between coins."""
