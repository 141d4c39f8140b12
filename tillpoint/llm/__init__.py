"""Preparation of text corpora for language-model training: one module per operator."""
