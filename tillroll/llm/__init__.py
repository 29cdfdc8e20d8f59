"""Operators that turn a raw document corpus into training data.

Each module holds one operator: filters (toxicity, quality, url trust),
near-duplicate search (text fingerprints, embeddings), benchmark
decontamination, chat rendering, and the output side (token files, packed
sequences, balanced shards). ``queries`` applies them to the tables of a data
folder.
"""
