"""Predefined jobs that run on a folder of input tables.

Every public function in these modules takes ``(spark, folder)`` and returns a DataFrame. Jobs that write
tables use a new workspace under ``spark.checkpoint.dir`` and return the data read back from it.
"""
