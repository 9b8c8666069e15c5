"""Column functions over captured HTTP headers and URLs.

Headers are stored as an ordered array of ``struct<name, value>``, exactly
as sent or received; names are matched without regard to letter case and
the first match wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Paging header, e.g. ``offres 0-149/496`` or a bare ``0-100``.
CONTENT_RANGE_PATTERN = r"^(?:\w+ )?(\d+)-(\d+)(?:/(\d+))?$"

# Rate-limit counters sent with every response, by output column.
RATE_LIMIT_HEADERS = {
    "burst_capacity": "x-ratelimit-burst-capacity-clientidlimiter",
    "remaining": "x-ratelimit-remaining-clientidlimiter",
    "replenish_rate": "x-ratelimit-replenish-rate-clientidlimiter",
    "requested_tokens": "x-ratelimit-requested-tokens-clientidlimiter",
}

_INTEGER = r"^\s*[+-]?[0-9]+\s*$"


def header(headers: Column | str, name: str) -> Column:
    """Value of the first header called ``name`` in any letter case."""
    col = F.col(headers) if isinstance(headers, str) else headers
    lowered = name.lower()
    hits = F.filter(col, lambda h: F.lower(h["name"]) == F.lit(lowered))
    return F.try_element_at(hits, F.lit(1))["value"]


def count_headers(headers: Column | str, name: str) -> Column:
    col = F.col(headers) if isinstance(headers, str) else headers
    lowered = name.lower()
    return F.coalesce(
        F.size(F.filter(col, lambda h: F.lower(h["name"]) == F.lit(lowered))),
        F.lit(0),
    )


def without_header(headers: Column | str, name: str) -> Column:
    """The header array minus every header called ``name`` in any case."""
    col = F.col(headers) if isinstance(headers, str) else headers
    lowered = name.lower()
    return F.filter(col, lambda h: F.coalesce(F.lower(h["name"]) != F.lit(lowered), F.lit(True)))


def first_value_map(headers: Column) -> Column:
    """Name-to-value map where a repeated name keeps its first value."""
    indexed = F.transform(headers, lambda h, i: F.struct(h["name"].alias("name"), h["value"].alias("value"), i.alias("i")))
    firsts = F.filter(
        indexed,
        lambda h: F.forall(
            indexed,
            lambda o: (o["i"] >= h["i"]) | (o["name"] != h["name"]) | o["name"].isNull(),
        )
        & h["name"].isNotNull(),
    )
    return F.map_from_entries(F.transform(firsts, lambda h: F.struct(h["name"], h["value"])))


def to_int(col: Column) -> Column:
    """Integer value of a header, or null when it is not an integer."""
    return F.when(col.rlike(_INTEGER), F.trim(col).try_cast("int"))


def content_range_part(col: Column, group: int) -> Column:
    """first position (1), last position (2) or total (3) of a content range."""
    part = F.regexp_extract(col, CONTENT_RANGE_PATTERN, group)
    return F.when(col.rlike(CONTENT_RANGE_PATTERN), F.nullif(part, F.lit("")).try_cast("bigint"))


def url_params(url: Column | str) -> Column:
    """Decoded query parameters of a URL; the first value of a name wins.

    The text after the first ``?`` is split on ``&`` and each pair at its
    first ``=``.  Names and values are percent-decoded.  No ``?`` gives an
    empty map.
    """
    col = F.col(url) if isinstance(url, str) else url
    query = F.when(F.instr(col, "?") > 0, F.substr(col, F.instr(col, "?") + 1)).otherwise(F.lit(""))
    pairs = F.filter(F.split(query, "&"), lambda p: p != F.lit(""))
    entries = F.transform(
        pairs,
        lambda p: F.struct(
            decode(F.substring_index(p, "=", 1)).alias("name"),
            F.when(F.instr(p, "=") > 0, decode(F.substr(p, F.instr(p, "=") + 1))).otherwise(F.lit("")).alias("value"),
        ),
    )
    return first_value_map(entries)


def decode(col: Column) -> Column:
    """Percent-decode (``+`` stays), keeping the raw text when it is not valid encoding."""
    return F.coalesce(F.try_url_decode(F.replace(col, F.lit("+"), F.lit("%2B"))), col)
