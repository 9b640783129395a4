"""Price direction classifier: training examples, splits, boosted trees, hyperparameter search and run tracking."""

import sys

from pyspark import cloudpickle

# Pickle by value so that task functions ship with the job and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
