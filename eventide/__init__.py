"""eventide: keyed event-stream processing on Spark DataFrames.

The same operators run over batch DataFrames (replaying a topic dump) and
Structured Streaming DataFrames (following a topic as it grows):

* ``sources``   - reading topic dumps, lookups, raw frames; writing topic folders
* ``functions`` - column-level helpers (discount arithmetic, event time, byte codecs)
* ``operators`` - filters, routing, re-keying, lookup and interval joins, counts,
  frame decoding and encoding
* ``plans``     - the shop's jobs end to end (VIP clients, sale enrichment,
  coupon discounts, songs per artist, frame ingest)
* ``streaming`` - the same jobs as restartable streaming queries
"""

import sys

from pyspark import cloudpickle

# Functions that run on the executors (the frame codec, the streaming count
# state) are shipped with the job by value, so executors need only PySpark,
# numpy, pandas and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
