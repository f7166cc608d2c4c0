"""Operators that prepare large text collections for language-model training.

Each module holds one operator with its general interface and a query of
``(spark, folder)`` that applies it to ``<folder>/documents.parquet``.
"""
