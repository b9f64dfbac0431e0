"""Compute, export, merge and publish the per-site reports."""
