"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface (DataFrames in, DataFrames out) and one query function of
(spark, tables_dir) that applies it to the whole `documents` table. Nothing else in the library imports this package.
"""
