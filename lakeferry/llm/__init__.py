"""Operators for preparing text corpora: tokens, quality, language, duplicates, licences,
URL rules, leaked benchmark passages and shards."""
