"""Preparation of text for language-model training: cleaning, deduplication, search,
licence and address filters, tokenizing, packing and token files, as Spark jobs.

Every operator takes a DataFrame and the names of its columns, selects only what it needs
(so other columns may have any name) and returns a DataFrame.  ``queries`` holds the jobs
that run them over the tables of a folder.
"""
