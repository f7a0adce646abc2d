"""Built-in reports over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<table>.parquet``. Other arguments are optional and
default to the reporting year and the standard config. The ``sql`` folder holds a DuckDB reference
query for each report, and the tests compare the results of the two.
"""
