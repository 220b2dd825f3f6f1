"""Predefined queries. Each takes ``(spark, data_dir)``, reads input tables from ``data_dir`` and returns a DataFrame.

Queries that run a job write to a new directory under ``spark.checkpoint.dir`` and read the result
back from there. To persist tables between runs, call the job directly with your own output directory.
"""
