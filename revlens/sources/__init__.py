"""Readers of the stored tables and raw files, and the sinks that store results."""
