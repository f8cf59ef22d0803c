"""Price models."""
