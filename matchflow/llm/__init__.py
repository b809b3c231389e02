"""Preparing text corpora for language-model training.

Each module holds one operator that works on any table with an id column and
a text (or vector) column; ``jobs`` applies them to stored tables.  NULL texts
count as empty everywhere.
"""
