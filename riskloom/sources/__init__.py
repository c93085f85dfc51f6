"""Input table readers and storage for features, models, reports and predictions."""
