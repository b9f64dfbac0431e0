"""Reusable DataFrame transformations. Each keeps its work distributed under heavy key skew."""
