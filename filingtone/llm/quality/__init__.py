"""Document quality scoring with gradient-boosted trees trained on text statistics."""
