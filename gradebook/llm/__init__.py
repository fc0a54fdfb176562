"""Preparation of text corpora for language-model training: cleaning, de-duplication, scoring, mixing, tokenizing."""
