"""Preparation of language-model training data: filtering, de-duplication, mixing, tokens and shards."""
