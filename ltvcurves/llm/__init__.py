"""Preparation of text corpora for training language models, on Spark.

Each module holds one operator that takes DataFrames and returns DataFrames,
and next to it a runnable query ``(spark, data_dir) -> DataFrame`` with
production parameters. Nothing else in the package imports this subpackage.
"""
