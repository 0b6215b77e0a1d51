"""Operators that prepare text for training language models, and jobs that apply them to tables."""
