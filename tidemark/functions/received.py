"""Parsing of the mailbox's received text.

A received text is accepted when it is an ISO-8601 date-time with a ``Z`` or
``+hh:mm``/``-hh:mm`` offset and an optional fraction of any length.  The date
and the clock time are read from the text itself, in its own offset; the
instant is converted to UTC with the fraction cut to microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_RECEIVED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"

_NORMALISED_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def received_instant(text: Column | str) -> Column:
    """UTC instant of a received text, or NULL when the text is not accepted.

    One regular-expression test validates the shape; the clock, the fraction
    and the offset then sit at known positions and are cut out directly.
    """
    t = _col(text)
    total = F.length(t)
    offset_len = F.when(t.endswith("Z"), F.lit(1)).otherwise(F.lit(6))
    offset = t.substr(total - offset_len + F.lit(1), offset_len)
    # characters after "yyyy-MM-ddTHH:mm:ss." and before the offset
    fraction_len = total - offset_len - F.lit(20)
    fraction = F.when(
        fraction_len > 0, t.substr(F.lit(21), F.least(fraction_len, F.lit(6)))
    ).otherwise(F.lit(""))
    normalised = F.concat(t.substr(F.lit(1), F.lit(19)), F.lit("."), F.rpad(fraction, 6, "0"), offset)
    return F.when(t.rlike(ISO_RECEIVED), F.try_to_timestamp(normalised, F.lit(_NORMALISED_FORMAT)))


def received_date(text: Column | str) -> Column:
    """Calendar date written in the text (its own offset, not UTC)."""
    t = _col(text)
    return F.when(received_instant(t).isNotNull(), F.try_to_date(F.substring(t, 1, 10)))


def received_time(text: Column | str) -> Column:
    """Clock time ``HH:mm:ss`` written in the text (its own offset)."""
    t = _col(text)
    return F.when(received_instant(t).isNotNull(), F.substring(t, 12, 8))
