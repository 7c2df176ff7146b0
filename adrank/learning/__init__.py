"""Machine learning models trained on event logs and rankings."""
