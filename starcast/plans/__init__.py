"""Batch jobs.

The jobs in ``files`` process raw files. All others take a SparkSession and the Parquet table directory, and
return a DataFrame. Jobs that write output also take ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Each module ending in ``_sql`` holds the DuckDB SQL reference queries that the tests
compare the corresponding job module against.
"""
