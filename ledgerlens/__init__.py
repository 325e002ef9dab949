"""ledgerlens: anomaly scoring for entity-by-month panel tables on Apache Spark.

The library profiles and cleans wide loan tables, derives time-series and
amortisation features, fits detectors on normal loans only, and calibrates,
fuses and evaluates their scores. Every operator takes and returns Spark
DataFrames, so the work is planned by Catalyst and runs on the cluster.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]


def _pickle_by_value() -> None:
    """Ship this package's functions with the tasks that use them.

    Arrow-batch operators pass library functions to Python workers; pickling
    them by value means executors do not need the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
