"""Whole jobs: each takes a session and the folder holding the input tables.

Every job reads its tables from ``data_dir`` (``<data_dir>/<table>.parquet``)
and returns a DataFrame; jobs that write (staging, streams, merges) write
below the shared folder named by ``spark.checkpoint.dir`` and return what
they wrote, read back.
"""
