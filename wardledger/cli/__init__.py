"""Command-line interface. Static configuration comes from a settings file; per-run dates and names are arguments."""
