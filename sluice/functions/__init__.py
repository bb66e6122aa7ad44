"""Column expressions shared by batch operators and streaming jobs.

Everything here returns a :class:`pyspark.sql.Column` built from built-in
functions, so it runs inside whole-stage code generation on the executors.
"""
