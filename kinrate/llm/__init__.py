"""Operators that turn a table of documents into training data for language models.

Each module holds one operator as a ``DataFrame -> DataFrame`` function and, beneath it, the job
that applies it to the ``documents`` table of a dataset folder. Nothing else in the library
imports this subpackage.
"""
