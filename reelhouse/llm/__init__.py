"""Operators that prepare text corpora for training language models.

Each module holds one operator as functions from DataFrames to a DataFrame;
``reelhouse.llm.jobs`` applies them to a folder of tables.
"""
