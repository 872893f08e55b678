"""Parameters of web addresses, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BROKEN_PERCENT_CODE = "%(?![0-9A-Fa-f]{2})"
REPLACEMENT = "\N{REPLACEMENT CHARACTER}"


def query_parameters(url: Column | str) -> Column:
    """The still encoded ``name=value`` parts between the first '?' and the first '#'; NULL without a '?'."""
    page = F.substring_index(url, "#", 1)
    start = F.instr(page, "?")
    return F.when(start > 0, F.split(F.substring(page, start + F.lit(1), F.length(page)), "&"))


def decoded(value: Column) -> Column:
    """``value`` with '+' as a space and percent codes as UTF-8 bytes; NULL if a code is broken or the bytes are no UTF-8.

    The decoder puts a replacement character for bytes that are no UTF-8, so text with more of them than were written in it is refused.
    """
    text = F.try_url_decode(F.when(~value.rlike(BROKEN_PERCENT_CODE), value))
    count = lambda c, mark: F.length(c) - F.length(F.replace(c, F.lit(mark), F.lit("")))
    written = count(value, REPLACEMENT) + count(F.upper(value), "%EF%BF%BD") / 9
    return F.when(count(text, REPLACEMENT) == written, text)


def query_value(parameters: Column | str, name: str) -> Column:
    """The first value of the parameter ``name`` that can be decoded and is not empty, else NULL."""
    parameters = F.col(parameters) if isinstance(parameters, str) else parameters
    own = F.filter(parameters, lambda p: p.startswith(f"{name}="))
    values = F.transform(own, lambda p: decoded(F.substring(p, F.lit(len(name) + 2), F.length(p))))
    return F.get(F.filter(values, lambda v: v != ""), F.lit(0))
