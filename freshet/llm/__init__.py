"""Operators that turn a text corpus into model-training data.

Each module holds one operator with a general interface over DataFrames and a
``(folder)`` job that applies it to a stored table.
"""
