"""End-to-end jobs. Each public job has the form ``job(spark, data_dir) -> DataFrame``:
it reads the raw tables from ``data_dir``, does its work on Spark, writes whatever tables
the job is responsible for under the session's checkpoint folder, and returns its result.

Where a job's result can be stated in SQL, the module holds that SQL as a constant named
after the job (``<JOB>_SQL``); it runs on DuckDB over the same tables, registered as views
under their table names, and the tests compare the two.
"""
