"""Spark analytics for service appointments: where cancellations occur and how they vary with workload."""

__version__ = "0.1.0"
