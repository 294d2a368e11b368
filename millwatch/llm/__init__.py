"""Operators that prepare text, conversations and embeddings for training language models."""
