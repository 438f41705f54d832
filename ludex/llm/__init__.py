"""Operators that turn a crawled corpus into training data.

Each module holds one operator that takes and returns DataFrames;
``ludex.llm.jobs`` applies them to the tables in a folder.
"""
