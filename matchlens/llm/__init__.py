"""Corpus preparation for language-model training: extraction, filtering, deduplication, scoring, packing.

Each module holds one operator with a general DataFrame interface and a
``run_*`` query over the stored ``documents``, ``pages``, ``benchmark`` and
``labels`` tables.
"""
