"""Ready-to-run plans: functions that take ``(spark, data_dir)`` and return one DataFrame.

A plan reads the Parquet tables in ``data_dir``, runs jobs or reports on them and returns the result.
Any output is written to a new directory under ``spark.checkpoint.dir``. Where the result can be expressed in
plain SQL, a ``*_SQL`` constant next to the plan holds the equivalent DuckDB query, and the tests compare the two.
"""
