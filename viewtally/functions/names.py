"""Collision-free names for temporary columns."""

from pyspark.sql import DataFrame


def unique_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Prefix each base name so that it does not collide with a column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(
        f"{prefix}{base_name}".lower() in existing_names for base_name in base_names
    ):
        prefix += "_"
    return [f"{prefix}{base_name}" for base_name in base_names]
