"""Prepare a text corpus for language-model training: filter, deduplicate, pack and shard it.

Operators read the ``doc_id`` and ``text`` columns. Unless documented otherwise, they return one row
per input row and preserve all input columns. An added column overwrites any column of the same name.
"""
