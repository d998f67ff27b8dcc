"""Readers for topic records, historical files and the model catalog."""
