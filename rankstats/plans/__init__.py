"""Ready-made jobs over the measurement tables.

Every job is a function ``(spark, data_dir, **options) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and returns its result lazily (jobs that write a table
return the written rows). Readings and observations are delivered more than once, so
every job first keeps one row per id.
"""
