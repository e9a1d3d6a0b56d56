"""Operators that prepare text for training language models: filters, joins and tokenizers."""
