"""Forecasts, predictions and recommendations learned from the observation log."""
