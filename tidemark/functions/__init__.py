"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from tidemark.functions.numeric import percent, round_half_even, seconds_between
from tidemark.functions.received import (
    received_date,
    received_instant,
    received_time,
)
from tidemark.functions.text import (
    domain_by_keywords,
    entity_by_patterns,
    reply_from_sheet_row,
    strip_outer_space,
)

__all__ = [
    "domain_by_keywords",
    "entity_by_patterns",
    "percent",
    "received_date",
    "received_instant",
    "received_time",
    "reply_from_sheet_row",
    "round_half_even",
    "seconds_between",
    "strip_outer_space",
]
