"""Operators for preparing language-model training data at scale.

They clean, deduplicate, scan, mix, score and encode a table of documents; see the modules.
"""
