"""Operators that prepare a text corpus for training language models.

Each module holds one operator on Spark DataFrames; ``queries`` applies them to
the tables of a data folder. ``words`` and ``membership`` are shared helpers.
"""
