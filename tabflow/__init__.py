"""tabflow: sales, retail, warehouse, time-series, streaming and regression jobs on Spark.

Every job is a plain function from DataFrames to DataFrames.  Readers and
writers live in :mod:`tabflow.sources`, column expressions in
:mod:`tabflow.functions`, reusable distributed operators in
:mod:`tabflow.operators`, the batch jobs in :mod:`tabflow.plans` and the
stream jobs in :mod:`tabflow.streaming`.
"""

__version__ = "0.1.0"
