"""Operators that clean and prepare text for training language models."""
