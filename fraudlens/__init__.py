"""fraudlens: payment-fraud analytics as Spark DataFrame and Structured Streaming jobs.

Layout:

- ``sources``   readers and writers of the lake tables, message captures and streams
- ``functions`` column expressions shared by several operators
- ``operators`` ``DataFrame -> DataFrame`` building blocks (cleaning, features, scoring,
  marts, reports, graph, models, investigation cases, controls)
- ``plans``     jobs that read the tables under a root folder and compose operators
- ``streaming`` Structured Streaming forms of the scoring and feature jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions of this package that run in Spark's Python workers (grouped-state
# and pandas UDFs) are shipped by value, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
