"""Text preprocessing for language-model training: filtering, deduplication, counting, packing and storage.

Operators take documents with `doc_id` and `text` columns. Null text is treated as empty. Other columns are passed
through unchanged, unless an operator adds a column of the same name, which overwrites the existing one.
"""
