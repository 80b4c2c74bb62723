"""Jobs that train models on the live feed."""

from datetime import date

# Train/test split: models train on list days before this date and are evaluated on the rest.
DEFAULT_CUTOFF = date(2024, 4, 1)
