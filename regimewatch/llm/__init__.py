"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and the job that applies it to
the tables of a data directory.  Operators read only the columns they name,
so extra columns of any name do no harm.  ``doc_id`` is the key of a
document: rows that repeat it are processed row by row.
"""
