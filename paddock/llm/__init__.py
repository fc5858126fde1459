"""Operators that prepare text corpora for training: filtering, deduplication, privacy, sharding, packing."""
