"""Web archives (WARC 1.1) with payload deduplication."""
