"""PII detection using strict patterns, plus looser candidate patterns classified by gradient-boosted trees."""
