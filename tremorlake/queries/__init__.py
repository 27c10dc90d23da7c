"""Named queries over a snapshot: each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that runs a job restores the snapshot into a new lake under the shared checkpoint directory, runs the job there,
and returns its output. The snapshot is never modified. Each module has a companion ``*_sql.py`` with equivalent DuckDB
SQL, which the tests use as the reference implementation.
"""
