"""Operators for preparing language-model training data: joins, privacy, tokens, quality, scoring."""
