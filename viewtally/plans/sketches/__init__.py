"""Approximate aggregations using fixed-size sketches that are built per task and then merged."""
