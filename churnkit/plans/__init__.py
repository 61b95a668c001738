"""Jobs over a folder of the project's tables.

Every job is a function ``job(spark, tables_dir) -> DataFrame`` that reads the tables
it needs from ``tables_dir`` and returns its result lazily, except where it must write
a table or fit a model on the way.  Where a result can be stated in SQL, the module
keeps that statement beside the job, as a constant named for what it computes; it
is written for DuckDB over views named like the tables and serves as a test oracle.
"""
