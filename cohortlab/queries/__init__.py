"""Predefined queries. Each takes a Spark session and the directory containing the study's Parquet tables.

Queries that write intermediate files or tables put them in a new directory under
``spark.checkpoint.dir``, which exists until the application ends. To persist these outputs, call the job
in ``cohortlab.plans`` or ``cohortlab.streaming`` with your own output paths.
"""
