"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a plain function from DataFrames to a
DataFrame; ``jobs`` applies them to the standard tables with production
parameters.
"""
