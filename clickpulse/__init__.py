"""clickpulse: clickstream and log analytics on Spark DataFrames.

The package turns raw site, ad, video and text-feed logs into typed tables and
computes rankings, funnels, page conversion, traffic counts, stream metrics and
key-value state updates.  Everything is a lazy DataFrame plan; nothing is
collected to the driver.

Sub-packages:

* ``functions``  - column expressions (splitting, strict time parsing, numbers)
* ``sources``    - table, text, JSON and Kafka-shaped readers and sinks
* ``operators``  - reusable relational building blocks (joins, top-k, numbering,
  session transitions, key-value state)
* ``plans``      - the analyses, each a function of ``(spark, folder)``
* ``streaming``  - Structured Streaming jobs over the same transforms
"""

import sys

from pyspark import cloudpickle

# Ship the package's Python helpers (the few Arrow UDFs) with each task by
# value, so executors run them without having clickpulse installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
