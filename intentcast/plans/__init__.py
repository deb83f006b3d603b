"""Batch jobs.

Every job takes a SparkSession and a data folder and returns a DataFrame; all other parameters are
optional keyword arguments. Jobs that persist output accept a `work_dir` and resume from completed
work when rerun with the same one. The default is a new folder under `spark.checkpoint.dir`.

Jobs expressible in SQL are tested against a reference query in `sql/<job>.sql`.
"""
