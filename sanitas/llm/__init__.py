"""Operators that prepare a text corpus for training language models.

Each module holds one operator with a general interface over DataFrames and a
job ``job(spark, folder)`` that applies it to the tables of a folder.
"""
