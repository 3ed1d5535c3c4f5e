"""The extractions, code lists from a code-list table, and batches of extraction requests."""
