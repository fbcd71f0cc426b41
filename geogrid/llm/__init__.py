"""Preparation of text, chat and vector data for training language models.

One module per operator; each takes and returns DataFrames (or columns) and can be used on
any table. The functions that take ``(spark, tables_dir)`` apply an operator to a whole input
table and return a digest of its output.
"""
