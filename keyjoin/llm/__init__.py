"""Operators for preparing language-model training data, over text, page and vector tables."""
