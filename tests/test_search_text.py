"""Search-text cleaning and the top terms against a plain-Python implementation, over whole tables."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from dialtrail.plans import reports

WORD = "[A-Za-z0-9_]"
ENTITY = re.compile(rf"(?<={WORD})&[a-z]+;(?={WORD})")
URL = re.compile(rf"(?<!{WORD})[a-z0-9]+://[a-z0-9.\-]+(/[a-z0-9?.%_\-+=&/]+)?")
SPACED = '^$<>"|,?~+[]{}#;!=*'


def clean(text):
    if text is None:
        return None
    text = text.replace("\r", " ").replace("\n", " ")
    text = ENTITY.sub(" ", text)
    text = URL.sub(" ", text)
    text = text.replace("`", "").replace("'", "")
    return "".join(" " if ch in SPACED else ch for ch in text)


def term(text):
    return re.sub(r"[ \t\n\x0b\x0c\r]+", " ", clean(text).lower()).strip(" ")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaning_and_top_terms_over_whole_table(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    table = pq.read_table(f"{folder}/web_calls.parquet", columns=["call_key", "search_query", "last_query"]).to_pylist()
    want = {r["call_key"]: (clean(r["search_query"]), clean(r["last_query"])) for r in table}
    got = {r.call_key: (r.search_query, r.last_query) for r in reports.clean_search_text(spark, folder).collect()}
    assert got == want

    counts = Counter(t for t in (term(r["search_query"]) for r in table if r["search_query"] is not None) if t)
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    expected = [(i + 1, t, n) for i, (t, n) in enumerate(ranked)]
    top = [(r["rank"], r.term, r.calls) for r in reports.top_search_terms(spark, folder).orderBy("rank").collect()]
    assert top == expected
