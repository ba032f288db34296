"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface, and a thin job of
``(spark, source_dir)`` that applies it to the whole ``documents`` table.
"""
