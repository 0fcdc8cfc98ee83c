"""Runnable jobs: each reads a folder of input tables and returns one result DataFrame.

Every job takes (spark, tables_dir, **parameters). Jobs that must leave tables behind write them
under the shared folder named by `spark.checkpoint.dir` and return what they wrote, read back.
"""
