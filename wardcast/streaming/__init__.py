"""Structured Streaming jobs that incrementally update claims, features and scores as files arrive.

Claims can arrive arbitrarily late, so no job uses a watermark or drops late data. Results do not
depend on micro-batch boundaries, arrival order or restarts.
"""
