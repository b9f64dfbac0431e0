"""Catalog tables that stage one report window's records, so that each report avoids scanning the full history."""
