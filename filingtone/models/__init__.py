"""Statistical models fitted on the features and texts."""
