"""tillroll: retail analytics on Apache Spark.

Raw sales and payment feeds become a validated star schema; dashboard
figures, recommendations and models are computed from it in batch or with
Structured Streaming. Every operator is a function from DataFrames to a
DataFrame; reads and writes happen at the edges, in ``tillroll.sources``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run inside pandas UDFs are shipped to the
# Python workers by value, so executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
