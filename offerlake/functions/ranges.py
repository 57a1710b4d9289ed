"""The `Content-Range` header of the offset-range feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# first-last/total, anywhere in the header text.
RANGE_PATTERN = r"(\d+)-(\d+)/(\d+)"


def _number(header: Column, group: int) -> Column:
    """A number of the match; null when there is none or it does not fit a long."""
    return F.regexp_extract(header, RANGE_PATTERN, group).try_cast("long")


def has_range(header: Column | str) -> Column:
    """True when the header holds a `first-last/total` match; false for null."""
    h = F.col(header) if isinstance(header, str) else header
    return F.coalesce(h.rlike(RANGE_PATTERN), F.lit(False))


def range_first(header: Column | str) -> Column:
    h = F.col(header) if isinstance(header, str) else header
    return _number(h, 1)


def range_last(header: Column | str) -> Column:
    h = F.col(header) if isinstance(header, str) else header
    return _number(h, 2)


def range_total(header: Column | str) -> Column:
    h = F.col(header) if isinstance(header, str) else header
    return _number(h, 3)
