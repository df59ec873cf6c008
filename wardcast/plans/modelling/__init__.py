"""Predict next year's hospital utilisation: fit, evaluate, tune, explain and score."""
