"""Data quality checks on records before and after loading."""
