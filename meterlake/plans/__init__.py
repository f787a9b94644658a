"""Named queries over a directory of tables.

Each query takes a SparkSession and the directory path, and returns a DataFrame. The directory
contains the following Parquet tables; a query requires only those it reads:

``trips``            a batch of raw trips with typed columns
``trip_feed``        subsequent trip records, each with ``message_id`` and ``received_at``
``trip_csv_lines``   a CSV batch as ``file_name``, ``line_no`` and ``line_text``
``trips_archive``    raw trips in the legacy schema, with timestamps as strings
``zones``            ``locationid``, ``borough``, ``zone_name`` and ``service_zone``

Any data a query writes goes to a new directory under ``spark.checkpoint.dir``. To control the
output paths, call the underlying operator or job directly.

Each constant ending in ``_SQL`` is a DuckDB reference implementation of the query above it. The
tests check that both return the same results.
"""
