"""Preparing text for language-model training: archives, page text, languages,
quality, duplicates, benchmark leaks, personal data, tokens and shards."""
