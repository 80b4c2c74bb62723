"""Incremental jobs that merge batches of new deliveries and readings into stored tables."""
