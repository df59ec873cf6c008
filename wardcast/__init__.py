"""Member-year features and hospital utilization models from health insurance claims, on Spark."""

__version__ = "0.1.0"
