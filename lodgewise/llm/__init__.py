"""Preparing text corpora and vectors for training language models."""
