"""Cancellation risk models, each fitted on counts pre-aggregated in Spark."""
