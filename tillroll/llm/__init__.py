"""Operators for preparing language-model training text: quality rules, near-duplicate
joins, personal data, language ID, URL rules, tokenization, mixing, sharding and search."""
