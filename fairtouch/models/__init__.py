"""Statistical models for attributing conversions to channels."""
