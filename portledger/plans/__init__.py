"""Reports and batch jobs, one package per domain.

In each package, `jobs` contains the entry points, which take a SparkSession and a data directory. The other
modules contain the DataFrame transformations, and `sql` provides equivalent SQL queries for the tests.
"""
