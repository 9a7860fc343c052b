"""Judges URLs by many wildcard rules at once, with a bit-parallel automaton.

All rules are packed into one row of 64-bit words, one bit per state.  A step of the
automaton shifts the whole row by one bit and masks it with the words of the next
character (Shift-And), so a URL is read once whatever the number of rules.

In a pattern, ``?`` is one character and ``*`` any run of characters, both without
``/``; ``**`` is any run of characters.  Patterns see canonical URLs: the host in lower
case and the path, without scheme, query and fragment.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER, SLASH = 0, 1
# state words held at once while a batch is judged (8 MB)
STATE_WORDS = 1 << 20
# parts of host names that mark unwanted sites
UNWANTED_HOST_PARTS = ("adult", "ads", "bets", "casino", "pills", "porn", "spam", "xxx")


@dataclass(frozen=True)
class UrlRule:
    """A pattern over whole canonical URLs, what it decides, and the site rule it stands for, if any."""

    pattern: str
    verdict: str
    site: str | None = None


def site_rules(verdicts: dict[str, str]) -> list[UrlRule]:
    """Rules for sites such as ``example.org/news/``: a host with its subdomains, and the start of the path.

    They are listed longest first, so the most specific one wins.
    """
    return [
        UrlRule(f"{start}{site}**", verdicts[site], site)
        for site in sorted(verdicts, key=lambda s: (-len(s), s))
        for start in ("", "*.")
    ]


def host_part_rules(parts: Iterable[str] = UNWANTED_HOST_PARTS) -> list[UrlRule]:
    """Rules that block hosts holding one of ``parts`` between dots or hyphens."""
    return [
        UrlRule(before + part + after + path, "block")
        for part in parts
        for before in ("", "*.", "*-")
        for after in ("", ".*", "-*")
        for path in ("", "/**")
    ]


def pack(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=-1, bitorder="little").view("<u8")


class ShiftAnd:
    """Patterns packed into bit masks.  Where several fit a URL, the one listed first wins."""

    def __init__(self, patterns: Sequence[str]):
        parsed = [re.findall(r"\*\*|.", p, re.DOTALL) for p in patterns]
        self.alphabet = np.array(sorted({ord(t) for p in parsed for t in p if t not in ("*", "**", "?", "/")}), np.uint32)
        symbols = {"/": SLASH} | {chr(c): k for k, c in enumerate(self.alphabet.tolist(), 2)}
        bits = 64 * max(1, -(-sum(1 + len(p) for p in parsed) // 64))
        # step: symbols that lead into a state; stay: symbols that a state survives
        step, stay = np.zeros((2, len(self.alphabet) + 2, bits), bool)
        start, final = np.zeros((2, bits), bool)
        self.pattern_at = np.full(bits, -1)
        within = np.arange(len(step)) != SLASH
        state = 0
        for number, tokens in enumerate(parsed):
            start[state] = True
            for token in tokens:
                if token == "**":
                    stay[:, state] = True
                elif token == "*":
                    stay[within, state] = True
                else:
                    state += 1
                    step[within if token == "?" else symbols[token], state] = True
            final[state] = True
            self.pattern_at[state] = number
            state += 1
        self.step, self.stay, self.start, self.final = pack(step), pack(stay), pack(start), pack(final)
        self.open = ~pack(final & stay.all(axis=0))

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """Number of the first pattern that fits each whole text, or -1."""
        rows = max(1, STATE_WORDS // len(self.start))
        parts = [self._match(texts[k : k + rows]) for k in range(0, len(texts), rows)]
        return np.concatenate(parts) if parts else np.zeros(0, int)

    def _match(self, texts: Sequence[str]) -> np.ndarray:
        length = np.array([len(t) for t in texts])
        codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        place = np.searchsorted(self.alphabet, codes)
        known = np.append(self.alphabet, 0)[place] == codes
        symbol = np.where(known, place + 2, np.where(codes == ord("/"), SLASH, OTHER))
        offset = np.cumsum(length) - length
        end = np.tile(self.start, (len(texts), 1))
        active, at = np.flatnonzero(length), 0
        state = end[active]
        while len(active):
            read = symbol[offset[active] + at]
            moved = state << np.uint64(1)
            moved[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state = (moved & self.step[read]) | (state & self.stay[read])
            at += 1
            # a text is done at its end, or when no further character can change its states
            going = (length[active] > at) & (state & self.open).any(axis=1)
            end[active[~going]] = state[~going]
            active, state = active[going], state[going]
        found = end & self.final
        word = (found != 0).argmax(axis=1)
        value = found[np.arange(len(texts)), word]
        lowest = np.log2(np.maximum(value & (~value + np.uint64(1)), np.uint64(1)).astype(float)).astype(int)
        return np.where(value != 0, self.pattern_at[word * 64 + lowest], -1)


def url_host(url: Column) -> Column:
    """Host of a URL in lower case (A to Z); empty without ``://`` or for NULL."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """Path of a URL, from the slash after its host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_url(url: Column, rules: Sequence[UrlRule], otherwise: str = "allow") -> Column:
    """The first of ``rules`` that fits each URL: a struct of site, pattern and verdict.

    Without a fitting rule, as for NULL, empty and malformed URLs, site and pattern are
    NULL and the verdict is ``otherwise``.  Whole URLs are read, however long.
    """
    automaton = ShiftAnd([r.pattern for r in rules])
    table = pd.DataFrame([(r.site, r.pattern, r.verdict) for r in [*rules, UrlRule("", otherwise)]], columns=["site", "pattern", "verdict"])
    table.loc[len(rules), "pattern"] = None

    def judge(urls: pd.Series) -> pd.DataFrame:
        return table.iloc[automaton.first_match(urls.tolist())].reset_index(drop=True)

    judged = F.pandas_udf(judge, "site string, pattern string, verdict string")
    return judged(F.concat(url_host(url), url_path(url)))
