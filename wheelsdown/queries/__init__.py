"""Predefined queries over a directory of Parquet tables. Each query takes ``(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``; call the jobs in
``wheelsdown.plans`` to set the output path. The ``*_sql`` modules contain independent DuckDB SQL
reference implementations that the tests compare the queries against.
"""
