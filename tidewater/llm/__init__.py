"""Operators that prepare training data for language models, each on Spark DataFrames.

Every module holds one operator with its general interface and a ``*_job(spark, folder)``
function that applies it to a whole landed table.
"""
