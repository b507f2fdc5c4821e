"""Operators that turn a raw text corpus into model training data.

Near and exact duplicates, benchmark leaks, language and licence labels, chat formatting,
token files, sequence packing and web archives.  Nothing else in ``seqforge`` imports this
subpackage.
"""
