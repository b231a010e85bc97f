"""Prediction and clustering models, trained and scored with Spark MLlib."""
