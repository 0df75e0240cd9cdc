"""Ready-to-run jobs over a folder of Parquet tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` (``<name>.parquet``) and returns its
result.  Jobs that publish layers write them under a fresh folder of the
session's checkpoint folder and return the published result.  The pinned run
parameters live in :mod:`scdflow.jobs.params`.
"""
