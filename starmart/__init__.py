"""starmart: a PySpark library that turns raw song metadata and listening-event logs into a
five-table star schema (songplays, users, songs, artists, time), loads it with several
conflict rules, stores it as partitioned or bucketed Parquet, checks its quality and
answers analytical questions on it.

Sub-packages:

* ``sources``   -- readers of the raw inputs and writers of stored tables
* ``functions`` -- column expressions (epoch conversion, calendar parts, keys, paths)
* ``operators`` -- DataFrame-to-DataFrame building blocks (dimensions, matching, loads,
  quality checks, reports, sessions, graph and learning jobs)
* ``plans``     -- end-to-end jobs taking ``(spark, input_root)``
* ``streaming`` -- Structured Streaming ingestion of newly landed log files
"""

__version__ = "0.1.0"
