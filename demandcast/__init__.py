"""demandcast: demand forecasting for many time series at once on Spark.

Raw request counts, retail invoice lines and meter readings are cleaned,
turned into regular series, given lag, rolling and calendar features,
forecast with naive, seasonal-naive, Holt-Winters, seasonal ARIMA and
boosted-tree models, and scored on a held-out window, all as DataFrame jobs.

Grouped-map functions of this package run in Python workers.  So that they
work whether or not the package is installed on the executors, the package
is registered for by-value pickling: the functions travel with the task.
"""

import sys


def _pickle_by_value() -> None:
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
