"""Analytics and ETL jobs.

Each job is a pure ``DataFrame -> DataFrame`` function over the stored
tables plus a ``run_*`` function of ``(spark, tables_dir)`` that reads the
tables, runs it, and performs the job's side outputs (reports, models,
published tables).
"""
