"""Corpus preparation for language-model training: language ID, quality rules, duplicate
removal, fingerprints, tokenisation, scoring, archives and sequence packing."""
