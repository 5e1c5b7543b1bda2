"""Entry points for all jobs and reports, each of the form `query(spark, data_dir) -> DataFrame`.

`data_dir` is treated as read-only. Queries that write use a new warehouse on shared scratch storage
and return the data written there. Each module has a companion `_sql` module with equivalent
DuckDB SQL, which the tests use as a reference implementation.
"""
