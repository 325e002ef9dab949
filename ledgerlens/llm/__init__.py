"""Operators that prepare text for training language models.

Each module holds one operator over tables of documents or pages. They take and
return Spark DataFrames, read whole texts and keep nothing that grows with the
corpus on Spark's driver. Unless a docstring says otherwise, a NULL text counts as
an empty one, repeated rows are separate rows, and columns that an operator does
not name are ignored, so that they may have any name.
"""
