"""Operators for preparing text corpora: fingerprints, duplicate removal, filtering and mixing."""
