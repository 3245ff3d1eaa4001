"""Named jobs: each takes a session and the folder holding the input tables.

The folder holds one Parquet table per entity (``payments.parquet``,
``merchants.parquet``, ...). Jobs that store results write under the
session's shared folder (``spark.checkpoint.dir``) into a new location per
run, so reruns never touch earlier output.
"""
