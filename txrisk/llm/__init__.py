"""Operators that prepare a text corpus for language-model training: filter, deduplicate, tokenize, pack and shard."""
