"""perigee: near-Earth-object close-approach analytics on Spark.

Landed feed pages are parsed, flattened, cleaned and deduplicated into a staged
table, modelled as a star schema with marts, scored for risk, tested
statistically, screened for anomalies and exported, all as DataFrame jobs.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Ship this package's functions and classes to Python workers by value, so
# UDFs work whether or not the package is installed where the tasks run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
