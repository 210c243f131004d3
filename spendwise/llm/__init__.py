"""Operators that prepare text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``,
``text``); :mod:`spendwise.llm.queries` applies them to the tables of a
folder. Nothing outside this package depends on it.
"""
