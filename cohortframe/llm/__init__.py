"""Operators that prepare text for training language models.

Each module holds one operator over a table of documents (or conversations). ``queries`` applies
every operator to the stored tables, and ``tables`` holds the helpers they share.
"""
