"""Operators for preparing large text corpora: filtering, deduplication, tokenising and packing.

Every operator takes and returns DataFrames of documents and reads the columns it names; any other
column of the input is left alone. Intermediate tables go to the folder in ``spark.checkpoint.dir``.
"""
