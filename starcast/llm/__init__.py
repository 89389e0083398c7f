"""Operators that turn a raw corpus into training data for language models.

They filter (``quality``, ``language``), extract (``extraction``), deduplicate (``exact_dedup``, ``near_dedup``),
search (``hash_forest``), tokenize (``bpe``, ``token_counts``), pack (``packing``) and shard (``sharding``).
``queries`` applies each to a directory of tables. Document DataFrames have ``doc_id`` (integer) and ``text`` columns.
"""
