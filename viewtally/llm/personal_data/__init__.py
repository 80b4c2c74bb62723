"""Detect personal data (PII) in text using weak supervision."""
