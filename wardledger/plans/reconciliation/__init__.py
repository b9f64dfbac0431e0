"""Reconciliation of the patients reported by site APIs against the central database."""
