"""Operators that prepare text corpora for training language models.

Each module holds one operator and, at its end, the query that applies it to
the stored tables.  ``text`` and ``graph`` hold what several of them share.
Tables may have any further columns, but names that start with an underscore are
the operators' own.
"""
