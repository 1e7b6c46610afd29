"""The queries, grouped by subject.  Each module holds DataFrame-level query
functions, ``*_job(spark, tables_dir)`` runners and, where the result can be
stated in SQL, the same result in DuckDB SQL for the tests."""
