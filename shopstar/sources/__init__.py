"""Scans of stored tables and raw drops, and the versioned table sink."""
