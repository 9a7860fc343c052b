"""Text expressions for triage: clean-up, keyword domains, entity patterns, replies.

The keyword and pattern rules are a deterministic stand-in for a language
model; ``tidemark.operators.model`` runs a real model instead when one is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import DOMAIN_LABELS

# Outer white space as str.strip() sees it: any Unicode white space character.
_OUTER_SPACE = r"(?U)^\s+|\s+$"

# Keyword rules, tried in order on the lower-cased body; the first hit wins.
DOMAIN_KEYWORDS = [
    ("Track and Trace", ["track", "container"]),
    ("Vessel Schedule", ["vessel", "schedule"]),
    ("Customs", ["customs"]),
    ("Invoice", ["invoice"]),
]
FALLBACK_DOMAIN = "Other"

# Shipment entities: a container id (3-4 letters and 3-7 digits, any case) or,
# failing that, an upper-case vessel name followed by a space and a number.
# Each must stand between non-alphanumeric characters or the ends of the text;
# the boundaries are lookarounds, so only the entity is matched.
CONTAINER_PATTERN = r"(?<![A-Za-z0-9])([A-Za-z]{3,4}[0-9]{3,7})(?![A-Za-z0-9])"
VESSEL_PATTERN = r"(?<![A-Za-z0-9])([A-Z]{3,} [0-9]{1,4})(?![A-Za-z0-9])"

REPLY_PREFIX = "Latest details - "


def strip_outer_space(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def normalised_name(c: Column) -> Column:
    """Folder-name key: outer white space removed, lower-cased."""
    return F.lower(strip_outer_space(c))


def domain_by_keywords(body: Column) -> Column:
    """One of the five support domains, by the first keyword rule that matches."""
    text = F.lower(body)
    expr = None
    for label, words in DOMAIN_KEYWORDS:
        hit = None
        for w in words:
            cond = F.coalesce(text.contains(w), F.lit(False))
            hit = cond if hit is None else (hit | cond)
        expr = F.when(hit, F.lit(label)) if expr is None else expr.when(hit, F.lit(label))
    return expr.otherwise(F.lit(FALLBACK_DOMAIN))


def _first_group(text: Column, pattern: str) -> Column:
    # regexp_extract gives '' when nothing matches; an entity is never empty
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def entity_by_patterns(body: Column) -> Column:
    """The leftmost container id, else the leftmost vessel name with number, else NULL."""
    return F.coalesce(_first_group(body, CONTAINER_PATTERN), _first_group(body, VESSEL_PATTERN))


def reply_from_sheet_row(row: Column, columns: Sequence[str]) -> Column:
    """Reply text built from one sheet row alone: every column as ``key: value``.

    ``row`` is a struct holding the sheet row; ``columns`` are its value
    columns, listed by name in code-point order and joined with ``'; '``.
    A NULL value is written as empty text.
    """
    parts = [
        F.concat(F.lit(f"{name}: "), F.coalesce(row.getField(name).cast("string"), F.lit("")))
        for name in sorted(columns)
    ]
    return F.concat(F.lit(REPLY_PREFIX), F.concat_ws("; ", *parts))


def domain_from_answer(answer: Column, labels: Sequence[str] = DOMAIN_LABELS) -> Column:
    """Accept a model's label only if, once stripped, it is one of the labels (case counts)."""
    cleaned = strip_outer_space(answer)
    return F.when(cleaned.isin(list(labels)), cleaned).otherwise(F.lit(FALLBACK_DOMAIN))


def entity_from_answer(answer: Column) -> Column:
    """A model's entity answer, stripped; ``NONE`` (any case) or empty means no entity."""
    cleaned = strip_outer_space(answer)
    return F.when((F.upper(cleaned) != "NONE") & (cleaned != ""), cleaned)


def reply_from_answer(answer: Column) -> Column:
    """A model's reply text with outer white space removed."""
    return strip_outer_space(answer)
