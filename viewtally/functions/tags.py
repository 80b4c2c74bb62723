"""Parsing for the tags field, formatted as ``"a"|"b c"`` or ``[none]``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtally.functions.fields import cleaned

# A pipe and its padding. Padding is only matched from its start, to keep matching linear-time.
_SEPARATOR = r"(?:(?<![\x00-\x20])[\x00-\x20]++)?\|[\x00-\x20]*+"


def tag_list(tags: Column) -> Column:
    """Split on every pipe and return the distinct tags, unquoted, trimmed and lowercased."""
    return F.array_except(
        F.split(F.lower(cleaned(tags)), _SEPARATOR), F.lit(["", "[none]"])
    )
