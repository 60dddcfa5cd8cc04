"""Preparing text corpora for language-model training.

Each module holds one operator with its general interface, and the report
functions of ``(spark, folder)`` that apply it to the corpus tables.
"""
