"""Readers and writers: typed tables, path and report CSV, deliveries and versioned state."""
