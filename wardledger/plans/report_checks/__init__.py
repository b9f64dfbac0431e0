"""Validation of the site files written by reporting runs, represented as one row per line."""
