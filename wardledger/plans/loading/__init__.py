"""Jobs that clean source tables and load them into the central store as numbered pulls."""
