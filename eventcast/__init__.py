"""Event-count forecasting on Spark.

Turns a log of safety event reports into a daily panel per business unit,
builds rolling count features and forward labels, fits per-unit models with
Spark ML or grouped least squares, and evaluates them with splits, folds,
predictor sweeps and cutoff backtests. Every step is a DataFrame-to-DataFrame
function, so Catalyst plans the whole chain.
"""

import sys

from pyspark import cloudpickle

# Python functions sent to executors (pandas UDFs, stateful streaming
# functions) are pickled with their code, so executors need not have the
# package installed or on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

