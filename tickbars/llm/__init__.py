"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface;
:mod:`tickbars.llm.jobs` runs them over the tables of a data folder.
"""
