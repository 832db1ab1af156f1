"""Structured Streaming loads of file drops and run events."""
