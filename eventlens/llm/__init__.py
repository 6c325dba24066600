"""Operators that prepare text corpora for training: duplicates, archives,
personal data, language, source mixing and subword sampling."""
