"""Operators that prepare text for language-model training: quality rules, deduplication, removal of
personal data, extraction of main text, source mixing, tokenization and exact vector search."""
