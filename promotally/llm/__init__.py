"""Preparation of text corpora, embeddings and crawled pages for training language models."""
