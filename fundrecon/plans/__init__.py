"""Named jobs over a folder of landed tables, one function per job.

Each job takes ``(spark, folder)`` where ``folder`` holds the inputs as
``<name>.parquet``, and returns a lazy ``DataFrame``.  Jobs that have a
plain-SQL statement of their result carry it as a ``*_SQL`` constant beside
the code; it reads the inputs as tables named after them.
"""
