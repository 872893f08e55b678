"""Term use of sources against a term-by-term count."""

import random
import re
from collections import Counter, defaultdict

import pytest

from dialtrail.llm import divergence
from dialtrail.llm.divergence import source_divergence


def brute_force(rows, min_docs, top):
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((r[1] or "", r[2] or "", r[3] or "") for r in rows):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        uses[lang, source].update(terms)
        holders[lang].update(set(terms))
    out = set()
    for lang, source in list(uses):
        kept = [t for t, n in holders[lang].items() if n >= min_docs]
        everyone = sum((uses[g] for g in list(uses) if g[0] == lang), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        own, mean = shares(uses[lang, source]), shares(everyone)
        others = {s: shares(uses[l, s]) for l, s in list(uses) if l == lang and s != source}
        pairs = [(-sum(abs(own[t] - q[t]) for t in kept), s.encode()) for s, q in others.items()]
        terms = [(mean[t] - own[t], t.encode()) for t in kept if uses[lang, source][t] and own[t] > mean[t]]
        for part, found, last in (("pair", pairs, None), ("term", terms, top)):
            out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(sorted(found)[:last])}
    return out


def test_divergence_equals_a_term_by_term_count(spark, monkeypatch):
    rng = random.Random(3)
    words = [w for i in range(400) for w in (f"{chr(97 + i % 26)}{chr(97 + i // 26)}", f"É{chr(97 + i // 26)}{chr(97 + i % 26)}漢")]
    rows = []
    for i in range(400):
        text = rng.choice([" ", "\n", "3", "-"]).join(rng.choice(words[: rng.choice((20, 200, 800))]) for _ in range(rng.randint(0, 80)))
        rows.append((i, text.upper() if i % 7 == 0 else text, rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "", None])))
    rows += rows[:20] + [(900, None, "en", "none"), (901, "12 34", "xx", "p"), (902, "rare", "xx", "q"), (903, "aa bb " * 3000, "en", "a"), (904, "", None, "a")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, lang string, source string, term string, n int")
    monkeypatch.setattr(divergence, "SLICE", 100)
    found = source_divergence(frame.repartition(3), min_docs=5, top=7).collect()
    expected = brute_force(rows, 5, 7)
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert source_divergence(frame.limit(0)).count() == 0


def test_shares_are_exact_for_counts_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    share = divergence.share(F.lit(3 * 10**12), F.lit(7 * 10**15 + 1), F.lit(11))
    assert spark.range(1).select(share).first()[0] == 1 + 10**9 * (3 * 10**12 + 5) // (7 * 10**15 + 56)
