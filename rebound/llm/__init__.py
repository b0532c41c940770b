"""Preparing text for language-model training: cleaning, deduplicating, packing and writing corpora.

Every module works on plain DataFrames with the columns it names; other columns are ignored or
carried through.  Nothing outside this package depends on it.
"""
