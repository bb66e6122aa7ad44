"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the project's tables as ``<name>.parquet``. Batch jobs return
lazy DataFrames; streaming jobs run their stream to the end of the available
input, then return the table they maintained.
"""
