"""Preparation of text, page and conversation data for training language models."""
