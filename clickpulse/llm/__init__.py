"""Preparation of language-model training data on Spark.

Each module holds one operator: chat formatting, exact top-k vector search,
near-duplicate detection, byte-level BPE, language identification, toxicity,
quality rules, sequence packing, URL filtering, compact token files, SentencePiece
encoding, fill-in-the-middle examples and Merkle manifests.
``datasets`` applies them to the tables of a data folder.
"""
