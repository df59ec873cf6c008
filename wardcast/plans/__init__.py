"""Claims jobs, with one package per subject area.

In each package, ``queries`` contains the entry points, which take a SparkSession and a directory of
Parquet tables. The other modules take DataFrames and paths. Each ``.sql`` file is a DuckDB
reference implementation of the query with the same name, used to verify its result independently.
"""
