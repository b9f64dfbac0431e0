"""Monitoring of site activity and reporting runs."""
