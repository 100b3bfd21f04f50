"""Named end-to-end queries.

Every query is a function ``(spark, data_dir) -> DataFrame`` that reads the
landed tables under ``data_dir`` and returns a lazy result.  Queries that run
a stream first drive it to completion into a fresh folder under the
session's checkpoint folder and return the written result.
"""
