"""Spark jobs that load, report on and reconcile the treatment records of health facilities."""

__version__ = "0.1.0"
