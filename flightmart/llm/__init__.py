"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a function from DataFrames to DataFrames;
``queries`` applies them to the tables of a folder.
"""
