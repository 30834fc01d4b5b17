"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Operators take DataFrames of documents with ``doc_id`` (bigint) and ``text`` (string) columns. Unless
noted otherwise, null text is treated as empty and other columns are ignored, regardless of name.
"""
