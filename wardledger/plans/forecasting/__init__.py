"""Predictive models for missed appointments and site visit volume."""
