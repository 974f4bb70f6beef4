"""Built-in jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables also accept ``output_dir``, which defaults to a new subdirectory of the shared
checkpoint directory. The data directory is never modified. Each job module has a companion module of
DuckDB SQL reference queries, which the tests use to validate the job results.
"""
