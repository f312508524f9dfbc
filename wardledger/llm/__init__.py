"""Text preprocessing for language model training: filtering, deduplication, packing and archives.

The operators take a DataFrame with a bigint ``doc_id`` and a string ``text``. They read only those
columns, by name, so additional columns may have any name.
"""
