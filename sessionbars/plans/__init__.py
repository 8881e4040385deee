"""Jobs and queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder of stored tables (``{data_dir}/{table}.parquet``).
Parameters such as as-of times and cut times are keyword arguments with the
values the daily schedule uses.
"""
