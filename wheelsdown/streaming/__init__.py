"""Structured Streaming jobs that keep the dataset, monitors and alerts up to date."""
