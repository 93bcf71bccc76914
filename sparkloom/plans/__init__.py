"""Runnable jobs over a folder of tables: each takes ``(spark, base)`` and returns a DataFrame.

Jobs whose result can be stated in SQL keep that statement beside them as a constant named
``<JOB>_SQL``; it reads the same tables as views and is used by the tests as an independent
check of the Spark plan.
"""
