"""Preparation of text for language-model training: extraction, filtering, deduplication, mixing and encoding.

Each module holds one operator with its own general interface, and a job of
``(spark, data_dir)`` that applies it to a whole table.
"""
