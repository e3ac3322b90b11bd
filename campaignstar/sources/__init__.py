"""Scans of input tables and feeds, and sinks for stored tables."""
