"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over a table of documents; ``queries`` applies
them to whole tables with production parameters.
"""
