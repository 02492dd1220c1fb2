"""Machine learning models trained on the store. Predictions are reported alongside held-out data."""
