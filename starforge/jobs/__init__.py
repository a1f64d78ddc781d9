"""Ready-to-run jobs over a folder of stored tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds one Parquet table per
name (``scrapcomp.parquet``, ``listing_pages.parquet``, the six warehouse
tables).  Jobs that write (publishes, staging appends, hand-off files) write
under the session's shared checkpoint folder, never into ``data_dir``.

Where SQL can state a job's result, the module defines it as a constant named
after what it computes (DuckDB dialect, over views named as the tables); the
tests compare the job with it.
"""
