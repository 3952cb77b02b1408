"""Ingest, forecast and verify currency rates on Spark.

``functions``  column expressions
``operators``  DataFrame to DataFrame transformations
``sources``    readers and writers for the landing zone, the store and the saved outputs
``jobs``       batch jobs that read from and write to storage paths
``streaming``  streaming versions of the jobs, and live tables
``plans``      named queries over a directory of tables
``llm``        optional operators that prepare a text corpus for training; nothing here imports it

``workspace`` manages intermediate results, and ``session`` provides SparkSession helpers for the jobs.
"""
