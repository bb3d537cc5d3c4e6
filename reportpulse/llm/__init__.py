"""Operators that prepare text, chats and embeddings for training language models."""
