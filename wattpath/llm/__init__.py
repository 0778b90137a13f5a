"""Operators that prepare training data for language models. See README.md in this folder."""
