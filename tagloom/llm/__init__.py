"""Preparation of language-model training text with Spark.

Each module holds one operator over a table of documents; ``jobs`` applies
them to a stored corpus.  Operators take and return DataFrames, read whole
texts, and treat a null text as an empty one unless they say otherwise.
"""
