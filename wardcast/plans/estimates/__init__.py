"""Approximate claim statistics using sketches of bounded size, regardless of claims per key."""
