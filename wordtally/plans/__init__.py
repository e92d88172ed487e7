"""Complete jobs and reports: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``.  Jobs that write result
files put them in a fresh folder under the session's shared checkpoint folder and
return what they read back.
"""
