"""Operators that prepare text corpora, chats, pages and embeddings for training language models."""
