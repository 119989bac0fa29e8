"""Operators that prepare text, web and embedding corpora for model training."""
