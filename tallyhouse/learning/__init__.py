"""Model training and pattern mining jobs."""
