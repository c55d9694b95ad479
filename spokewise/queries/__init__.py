"""Ready-to-run queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables use
a new scratch directory; call the job in ``spokewise.plans`` to choose the output directory.
The ``*_sql`` modules contain equivalent DuckDB SQL, used as a reference in the tests.
"""
