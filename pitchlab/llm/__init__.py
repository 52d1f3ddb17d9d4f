"""Operators that prepare text and vector collections for training language models.

Each module holds one operator with its own general interface, and the job that applies it
to a folder's tables as ``job(spark, data_dir) -> DataFrame``. Nothing else in the library
imports this subpackage.
"""
