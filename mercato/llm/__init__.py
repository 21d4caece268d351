"""Preparing text corpora for language-model training: one module per operator.

Every operator takes and returns DataFrames; the job functions beside them take
``(spark, tables_dir)`` and read ``<tables_dir>/<name>.parquet``.
"""
