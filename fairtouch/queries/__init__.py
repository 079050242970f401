"""Predefined queries that run the jobs, reports and models with the team's standard settings.

Every query takes ``(spark, data_dir)``, reads the tables in that folder and returns a DataFrame.
Queries that write files accept an ``output`` folder and can be rerun against it; the default is
a new folder under ``spark.checkpoint.dir``. To use other settings, call the underlying function
directly.
"""
