"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface over DataFrames and, at
its end, the query that applies it to the tables of a folder. Nothing else in
the library imports this package. Operators whose work is per-text code run it
in Arrow batches on the executors, so the package must be importable there.
"""
