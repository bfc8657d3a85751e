"""Operators that prepare text corpora for language-model training.

Each operator is a function from DataFrames to a DataFrame in a module of its
own; ``queries`` applies them to a folder of tables.
"""
