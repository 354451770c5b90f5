"""Jobs that prepare text, token and embedding tables for training language models."""
