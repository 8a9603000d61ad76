"""Corpus preparation for language models: filters, near-duplicate removal, decontamination, sharding and tokens."""
