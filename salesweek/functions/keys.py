"""Series keys, year labels and attribute normal forms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five attributes that identify a series, in the coded key's order.
SERIES_ATTRIBUTES = ("division", "gender", "category", "channel")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coded_key(division="division", gender="gender", category="category",
              channel="channel", year="year") -> Column:
    """``division_gender_category_channel_year``; null parts are skipped.

    Never null (empty text when every part is null).  Different series can
    share a key text because nulls are skipped and ``_`` is not escaped.
    """
    return F.concat_ws("_", _col(division), _col(gender), _col(category), _col(channel),
                       _col(year).cast("string"))


def year_label(year="year") -> Column:
    """``RY`` plus the year's last two digits: 2019 -> ``RY19``."""
    return F.concat(F.lit("RY"), F.lpad((_col(year) % 100).cast("string"), 2, "0"))


def spec_key(division="division", gender="gender", category="category",
             channel="channel", year="year") -> Column:
    """``RYyy_CHANNEL_DIVISION_GENDER_CATEGORY``, upper case, nulls skipped."""
    return F.concat_ws(
        "_", year_label(year), F.upper(_col(channel)), F.upper(_col(division)),
        F.upper(_col(gender)), F.upper(_col(category)))


def normalize_text(c) -> Column:
    """Surrounding white space removed, Unicode upper case; empty becomes null."""
    t = F.upper(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))
    return F.when(t != "", t)
