"""Operators for preparing language-model training text.

Each module holds one operator with its general interface and, at its end,
a job of ``(spark, data_dir)`` that applies it to the whole table it is for.
"""
