"""Corpus preparation for language-model training: archives, filtering, de-duplication, mixing, output."""
