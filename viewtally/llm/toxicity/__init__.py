"""Toxicity scoring with a classifier regularised against sensitivity to identity terms."""
