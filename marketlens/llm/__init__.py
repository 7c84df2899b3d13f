"""Training-data operators: text quality, de-duplication, tokenizers, archives and chat data."""
