"""Preparing text corpora for language-model training.

Each module holds one operation as a function over DataFrames; ``jobs`` holds
the functions of ``(spark, data_dir)`` that run them over whole tables.
"""
