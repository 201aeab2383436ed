"""Preparation of text corpora for language-model training: filters, deduplication, scoring, mixing.

Each module holds one operator on DataFrames and, below it, the job that applies it to a folder of
tables (``{base}/documents.parquet`` and so on). Nothing else in the library imports this package.
"""
