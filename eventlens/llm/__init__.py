"""Operators that prepare a text corpus for training language models.

Each module holds one operator on DataFrames and a job ``(spark, data_dir)``
that applies it to the tables of a folder.
"""
