"""Training-data preparation for language models: counting, packing, storing, scoring,
deduplicating, searching, mixing and sharding text documents and their vectors.

Each module holds one operator that works on any DataFrame with the named columns;
``jobs`` applies them to the ``documents`` and ``embeddings`` tables of a folder.
"""
