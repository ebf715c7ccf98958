"""Preparation of text corpora for language-model training, as distributed Spark jobs.

Every operator takes DataFrames and returns DataFrames; texts are always processed whole.
"""
