"""Expansion of dates into calendar periods."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtally.functions.values import month_text


def explode_periods(date_text: Column, *levels: str) -> Column:
    """Explode a yyyy-mm-dd string into one (``level``, ``period``) row per requested level."""
    periods = {
        "day": date_text,
        "month": month_text(date_text),
        "year": F.substring(date_text, 1, len("yyyy")),
        "all": F.lit("all"),
    }
    rows = (
        F.struct(F.lit(name).alias("level"), periods[name].alias("period"))
        for name in levels
    )
    return F.inline(F.array(*rows))
