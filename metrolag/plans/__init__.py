"""Job definitions. Each job takes a Spark session and a data directory and returns a DataFrame.

Jobs that write files accept an ``output_dir``, which defaults to a new directory in shared storage.
The ``*_sql`` modules contain the DuckDB reference queries that the tests compare job results against.
"""
