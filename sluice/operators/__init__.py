"""Batch operators: DataFrame-to-DataFrame functions built from built-in Spark functions."""
