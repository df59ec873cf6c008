"""Readers, writers and persisted state. Paths may be any URI accessible to the Spark deployment."""
