"""Preparing text corpora for language-model training: search, scoring, filtering, de-duplication, encoding."""
