"""Prediction and clustering models trained on events, each with its own evaluation metrics."""
