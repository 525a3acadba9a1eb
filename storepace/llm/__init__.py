"""Preparation of text corpora for language-model training.

Each module holds one operator with a general DataFrame interface;
``jobs`` holds the ready-made reports over a folder of tables.
"""
