"""Text corpus preparation for model training: filtering, deduplication, mixing, sharding and token files.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``; rename input columns to match.
``queries`` applies each operator to a data folder. Nothing else in Siltline depends on this package.
"""
