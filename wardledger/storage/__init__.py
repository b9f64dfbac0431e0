"""File system helpers, shared scratch space and job metadata persisted between runs."""
