"""starload: schema-driven JSON ingestion and incremental star-schema loading on Spark.

The package turns raw JSON activity logs and song metadata into a star schema
(one fact, four dimensions) and offers the reports, audits and streaming jobs a
data team runs around such a warehouse.  Every job is a DataFrame plan; only
``warehouse`` writes tables.
"""

import sys

from pyspark import cloudpickle

# The few functions that run inside Python workers (grouped pandas steps) are
# shipped with the task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["schemas", "warehouse", "pipeline"]
