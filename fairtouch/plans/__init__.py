"""End-to-end batch and incremental jobs that are safe to rerun."""
