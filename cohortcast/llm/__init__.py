"""Preparing text corpora for training language models, built on Spark DataFrames.

Each module holds one operation: it takes DataFrames, works on all their rows and returns a
DataFrame.  The functions named after a job take ``(spark, data_dir)`` and read their tables there.
"""
