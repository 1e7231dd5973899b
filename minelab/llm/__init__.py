"""Operators that prepare text corpora for training language models.

Each module holds one operator on a table of documents; :mod:`minelab.llm.jobs`
applies them to the tables of a folder.
"""
