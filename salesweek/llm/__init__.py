"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents, pages or vectors: exact and
near-duplicate removal, toxicity and quality scoring, mixing sources, packing token sequences,
counting tokens per section, resharding, exact vector search and URL filtering.
``salesweek.llm.queries`` applies them to whole tables in a folder.
"""
