"""Prepare records for external sharing."""
