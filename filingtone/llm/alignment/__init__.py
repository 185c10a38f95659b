"""Token alignment and vocabulary mapping between two tokenizers applied to the same text."""
