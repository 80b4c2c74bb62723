"""Publish-time analysis of listed videos."""
