"""Readers and writers for raw JSON lines, CSV reports, typed tables and persisted state."""
