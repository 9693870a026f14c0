"""Preparation of large text corpora for model training.

Each module holds one operator over a table of documents (``doc_id``,
``text`` and whatever else the table carries), pages or embeddings.  The
operators share the vectorized tokenizer in ``text`` and the connected
components in ``graph``.
"""
