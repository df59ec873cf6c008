"""Profiles, correlations and drift of the 139 model features, with missing values left null."""
