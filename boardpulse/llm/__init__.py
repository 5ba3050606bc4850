"""Corpus operators for language-model training data.

Each module holds one operator on tables of documents or pages, with its own
general interface, and a ready-to-run job ``(spark, data_dir)`` that applies
it to a whole table.
"""
