"""Cleaning of free-text search strings, as column expressions.

The cleaning runs in a fixed order and never trims, collapses spaces or changes
case: line breaks, then HTML entities between word characters, then URLs, then
punctuation. Word characters are ASCII only, so Cyrillic text next to an
entity does not count as a word character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = "[A-Za-z0-9_]"
# A lower-case named entity such as '&nbsp;' with a word character on both sides.
ENTITY_PATTERN = rf"(?<={WORD})&[a-z]+;(?={WORD})"
# A lower-case 'scheme://host[/path]' that does not follow a word character.
URL_PATTERN = rf"(?<!{WORD})[a-z0-9]+://[a-z0-9.\-]+(/[a-z0-9?.%_\-+=&/]+)?"
# Characters replaced by one space each, then characters deleted (backtick and apostrophe),
# and finally '*', which also becomes a space.
SPACED_CHARS = '^$<>"|,?~+[]{}#;!='
DELETED_CHARS = "`'"
STAR = "*"


def clean_search_text(c: Column | str) -> Column:
    """Cleaned search text; NULL stays NULL."""
    c = F.col(c) if isinstance(c, str) else c
    no_breaks = F.translate(c, "\r\n", "  ")
    no_entities = F.regexp_replace(no_breaks, ENTITY_PATTERN, " ")
    no_urls = F.regexp_replace(no_entities, URL_PATTERN, " ")
    # One translate does the punctuation step and the '*' step: neither produces
    # a character that the other would change. Characters past the end of the
    # replacement string are deleted.
    spaced = SPACED_CHARS + STAR
    return F.translate(no_urls, spaced + DELETED_CHARS, " " * len(spaced))


def normalise_term(c: Column | str) -> Column:
    """A cleaned search string lower-cased, white space runs collapsed, then trimmed."""
    cleaned = clean_search_text(c)
    return F.trim(F.regexp_replace(F.lower(cleaned), r"\s+", " "))
