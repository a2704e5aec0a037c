"""Preparing a text corpus for language-model training.

Each module holds one operator with its own general interface, and a function taking
``(spark, source_dir)`` that applies it to a whole source table. ``common`` has what they share:
staged tables, connected components over links, and removing listed documents.
"""
