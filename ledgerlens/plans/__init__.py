"""The jobs: each is a function ``(spark, folder) -> DataFrame`` over the register's
tables. Where a job's result can be stated in SQL, the SQL sits next to it as a
``*_SQL`` constant, and the tests compare the two in DuckDB."""
