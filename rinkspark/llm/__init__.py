"""Operators for preparing language-model training text: mixing, filtering,
deduplication, pseudonyms, fingerprints, sharding and packing."""
