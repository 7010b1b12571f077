"""Preparing text corpora for language-model training: filters, near-duplicate and
passage removal, mixing, sharding, search and token files."""
