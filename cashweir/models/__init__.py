"""Risk score validation and trained models."""
