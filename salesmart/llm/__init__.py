"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface; ``queries`` applies
them to stored tables. Text columns may hold nulls, which count as empty
texts. Columns an operator adds replace input columns of the same name.
"""
