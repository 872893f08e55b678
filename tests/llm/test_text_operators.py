"""The text operators against brute force on small made-up tables with odd rows."""

import hashlib
import os
import random
import tracemalloc
import zlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from dialtrail.llm.components import components
from dialtrail.llm.decontamination import find_leaks
from dialtrail.llm.jaccard import full_sets, marked_documents, not_told_apart, signed_sets, similar_groups
from dialtrail.llm.labelled import fold
from dialtrail.llm import language_model
from dialtrail.llm import near_vectors as vectors_module
from dialtrail.llm.language_model import score_documents
from dialtrail.llm.near_vectors import linked_pairs, near_vectors, plan_tables, table_codes
from dialtrail.llm.packing import load_encoding, pack
from dialtrail.llm.pii import TAGS, Tagger, fit_tagger, pattern_spans, personal_spans, possible_spans, reading_windows, redacted, spans_of, training_ids
from dialtrail.llm.quality import fit_quality, quality_score
from dialtrail.llm.repeats import phrases, reach, remove_repeats
from dialtrail.llm.sharding import shard_documents
from dialtrail.llm.tagger import _lstm, best_paths, emissions, new_weights
from dialtrail.llm.text_arrays import runs, shingles, text_bytes, words
from dialtrail.llm.toxicity import fit_toxicity, toxicity_score
from dialtrail.sinks.store import materialise
from pyspark.sql import functions as F

WORDS = [f"w{i}" for i in range(400)]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, a shared passage, repeats inside a text, and odd rows."""
    rng = random.Random(4)
    base = [prose(rng, rng.randint(1, 150)) for _ in range(40)]
    passage = prose(rng, 60)
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in base[i].split()) for i in range(10)]
    odd = [None, "", " \n\t ", "one", "É è ñ " * 50, "ab" * 400, prose(rng, 4000)]
    return base + base[:5] + near + [f"{prose(rng, 20)} {passage} {prose(rng, 20)}" for _ in range(4)] + odd


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "x", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, part string, row int").repartition(3).cache()


def test_groups_equal_pairwise_comparison(documents, texts):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: r for r in similar_groups(documents).collect()}
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == root


def test_short_texts_of_one_template_are_not_paired(spark):
    """Made-up texts that share most of their shingles with all others, but too few to be alike."""
    number = F.col("id").cast("string")
    apart = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("this page belongs to the user called n"), number).alias("text"))
    alike = spark.range(100_000, 100_200).select(F.col("id").alias("doc_id"), F.concat(F.lit("this other page belongs to the very old user that is called n"), number).alias("text"))
    groups = similar_groups(apart.unionByName(alike)).groupBy("component_id").count()
    assert groups.filter("count > 1").collect() == [(100_000, 200)]


def test_only_compared_texts_leave_the_scan(spark):
    texts = spark.range(-2000, 2000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    wanted = texts.filter("doc_id % 7 = 0").select("doc_id")
    picked = marked_documents(texts, wanted)
    assert wanted.join(picked, "doc_id", "left_anti").isEmpty() and picked.count() <= wanted.count() + 5
    assert picked.filter("text != concat('text ', doc_id)").isEmpty()


def test_whole_sets_need_one_python_worker_a_task(documents, capsys):
    wanted = documents.filter("doc_id < 9").select("doc_id")
    sets = full_sets(documents.select("doc_id", "text"), wanted, 5)
    sets.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert {r.node for r in sets.collect()} >= set(range(9))


def test_hashing_many_texts_needs_little_memory():
    data, offsets = text_bytes(pa.array(["some words of a text " * 50] * 4000))
    tracemalloc.start()
    for first, last in runs(offsets):
        shingles(*words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]), 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6


def test_sketches_tell_unlike_sets_apart_and_lose_no_link(spark):
    """Made-up texts that keep a known part of the first one of their size, compared with all others."""
    rng, texts = random.Random(8), []
    for n in (3, 40, 130, 250, 900):
        base = [rng.choice(WORDS) for _ in range(n)]
        texts += [" ".join(base[: n - n * k // 20] + [rng.choice(WORDS) for _ in range(n * k // 20)]) for k in range(0, 20, 2)]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} for w in (t.split() for t in texts)]
    # Id 0 has a second text, so nothing is known of its set.
    named = signed_sets(spark.createDataFrame([*enumerate(texts), (0, "another text")], "doc_id long, text string"), 5, Fraction(3, 4))
    near = lambda n, m: 3 * max(n, m) <= 4 * min(n, m)
    every = [(a, b) for a in range(len(texts)) for b in range(a) if not b or near(len(sets[a]), len(sets[b]))]
    left = {tuple(r) for r in not_told_apart(spark.createDataFrame(every, "a long, b long"), named, Fraction(3, 4)).collect()}
    linked = {(a, b) for a, b in every if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])}
    assert linked <= left and {(a, 0) for a in range(1, len(texts))} <= left
    unlike = {(a, b) for a, b in every if b and 2 * len(sets[a] & sets[b]) < len(sets[a] | sets[b]) and len(sets[b]) > 30}
    assert len(left & unlike) < len(unlike) / 20


def check_against_brute_force(frame, texts, **options):
    data = [(t or "").encode() for t in texts]
    counts = {}
    for d in data:
        for i in range(len(d) - 199):
            counts[d[i : i + 200]] = counts.get(d[i : i + 200], 0) + 1
    for row in remove_repeats(frame, **options).collect():
        own = data[row.doc_id]
        gone = np.zeros(len(own), bool)
        for i in range(len(own) - 199):
            if counts[own[i : i + 200]] > 1:
                gone[i : i + 200] = True
        kept = bytes(b for b, g in zip(own, gone) if not g)
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(own), gone.sum(), hashlib.sha256(kept).hexdigest())


def test_repeated_strings_equal_brute_force(documents, texts):
    check_against_brute_force(documents, texts)


def test_common_phrases_are_spread_with_the_same_result(spark, texts):
    rng = random.Random(9)
    line = prose(rng, 35)
    more = [*texts, *(f"{prose(rng, 30)} {line} {prose(rng, 30)}" for _ in range(30)), *[f"{line} {texts[0]} {line}"] * 5]
    for common in (0, 4):
        check_against_brute_force(spark.createDataFrame([*enumerate(more)], "doc_id long, text string"), more, common=common)


def test_strings_are_sent_with_their_smallest_phrase_only():
    """Made-up letters: each string is within the reach of its smallest phrase, and of few others."""
    data = np.random.default_rng(2).integers(97, 123, 30_000).astype(np.uint8)
    offsets = np.array([0, 150, 10_000, 10_200, 30_000])
    marks, starts = phrases(data, offsets, 200)
    owner = np.searchsorted(offsets, starts, "right") - 1
    low, high = reach(offsets, owner, marks, starts, 200)
    times = np.zeros(len(data), int)
    for a, b in zip(low, high):
        times[a : b - 199] += 1
    whole = np.concatenate([np.arange(a, b - 199) for a, b in zip(offsets, offsets[1:])])
    assert times[whole].min() == 1 and times.sum() < 1.05 * len(whole)


def test_unique_text_beside_a_shared_run_stays(spark):
    rng = random.Random(8)
    texts = [f"{prose(rng, 60)}{unit * 150}{prose(rng, 60)}" for unit in (" a", " a", "And ", "And ")]
    rows = [*enumerate(texts), (0, texts[0])]
    check_against_brute_force(spark.createDataFrame(rows[:4], "doc_id long, text string"), texts)
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).filter("doc_id = 0").collect()
    assert [r.n_removed for r in found] == [len(texts[0])] * 2


def test_packing_gives_every_token_once(documents, texts):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        encoding = load_encoding(file.read())
    pieces = pack(documents, folder, 64).orderBy("doc_id", "start").collect()
    for doc_id, text in enumerate(texts):
        ids, at = np.array([*encoding.encode_ordinary(text or ""), 0], "<u4"), 0
        for p in (p for p in pieces if p.doc_id == doc_id):
            assert p.start == at and p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert sorted(filled) == list(range(len(filled))) and set(list(filled.values())[:-1]) <= {64}


def test_tokens_equal_the_json_tokenizer(texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        encoding = load_encoding(file.read())
    for text in [*(t for t in texts if t), "a  b\n\n c\t", "it's 12345 £€ 漢字 🙂", "<|endoftext|>", "a<|endoftext|> b<|endoftext|", "x" * 3000]:
        assert tokenizer.encode(text, add_special_tokens=False).ids == encoding.encode(text, allowed_special="all")


def test_shards_are_even_and_keep_equal_texts_together(documents, texts):
    rows = shard_documents(documents, 6).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
        assert r.size == len((texts[r.doc_id] or "").encode()) + 8
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(slots) == 6 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    homes = {}
    for r in rows:
        homes.setdefault(texts[r.doc_id] or "", set()).add(r.shard)
    assert sum(len(h) > 1 for h in homes.values()) <= 1


def test_a_group_larger_than_a_shard_fills_whole_shards(spark):
    same = spark.createDataFrame([(i, "same" if i < 60 else f"t{i}") for i in range(120)], "doc_id long, text string")
    shards = [r.shard for r in shard_documents(same, 6).collect() if r.doc_id < 60]
    assert max(np.bincount(shards)) == 20 and len(set(shards)) <= 4


def test_leaks_with_edits_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(8)
    item = prose(rng, 40)
    edited = item.upper().replace("W1", "v1", 3)
    rows = [(0, f"{prose(rng, 50)}, {item}! {prose(rng, 9)}"), (1, f"{prose(rng, 5)}\n{edited}"), (2, prose(rng, 300)), (3, None), (4, ""), (5, item[: len(item) // 2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = {r.doc_id: r for r in find_leaks(docs, bench).collect()}
    assert set(found) == {0, 1} and found[0].edits == 0 and found[1].edits > 0
    assert rows[0][1][found[0].start : found[0].end] == item
    assert find_leaks(docs, bench.limit(0)).count() == 0


def test_personal_data(spark):
    """All addresses, numbers and credentials here are made up for the test."""
    text = "a@b.c._x@y.zz 1.2.3.4.5.6.7.8 1.2.3.999 x 4111 1111-1111 1111 x 4111111111111112 x +1 (212) 555-0100 +12"
    found = [(("email", "ip", "card", "phone")[k], text[s:e]) for s, k, e in pattern_spans(text)]
    assert found == [
        ("email", "a@b.c"), ("email", "._x@y.zz"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("card", "4111 1111-1111 1111"), ("phone", "+1 (212) 555-0100")
    ]
    rng = random.Random(1)
    secret = lambda: "".join(rng.choice("0123456789abcdef") for _ in range(32))
    rows = [(i, f'{prose(rng, 30).replace("w", "q")} token = "{secret()}" {prose(rng, 9)}') for i in range(60)] + [(60, None), (61, ""), (62, "é x@y.zz é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = personal_spans(docs, fit_tagger(docs))
    out = {r.doc_id: r for r in docs.select("doc_id", spans.alias("s")).join(docs, "doc_id").withColumn("r", redacted(F.col("text"), F.col("s"))).collect()}
    assert sum("<secret>" in out[i].r for i in range(60)) >= 54
    assert (out[60].r, out[61].r, out[62].r) == (None, "", "é <email> é")
    assert Tagger(None).tag(["a1"]) == [[]]


def test_credentials_of_letters_alone_are_found_in_plain_text(spark):
    """All credentials here are made up for the test; no text holds a digit or an at sign."""
    rng = random.Random(6)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    plain = lambda n: " ".join(letters(rng.randint(2, 9)) for _ in range(n))
    secrets = [letters(24) for _ in range(60)]
    rows = [(i, f"{plain(rng.randrange(200))} password = {s} {plain(rng.randrange(200))}") for i, s in enumerate(secrets)] + [(i, plain(150)) for i in range(60, 120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = personal_spans(docs, fit_tagger(docs))
    found = {r.doc_id: r.s for r in docs.select("doc_id", spans.alias("s")).collect()}
    assert sum(any(rows[i][1][x.start : x.end] == secrets[i] for x in found[i]) for i in range(60)) >= 54
    assert sum(bool(found[i]) for i in range(60, 120)) <= 3


def test_every_letter_is_read_and_certain_letters_do_not_change_the_best_path():
    for letters in (1, 48, 49, 96, 384, 385, 432, 433, 5000):
        starts, sizes = reading_windows(letters)
        assert starts[0] == 0 and (starts[1:] == (starts + sizes)[:-1] - 48).all() and starts[-1] + sizes[-1] >= letters
    rng = np.random.default_rng(4)
    for _ in range(30):
        moves = 0.5 * rng.standard_normal((TAGS, TAGS)).astype(np.float32)
        scores = rng.standard_normal((600, TAGS)).astype(np.float32)
        scores[:, 0] += np.where(rng.random(600) < 0.9, 20, 0)
        path = best_paths(scores, np.array([0]), np.array([600]), moves)
        possible = possible_spans(scores, moves)
        assert (path[~possible] == 0).all() and 0 < (~possible).sum() < 600
        tagger, begins = Tagger({"moves": moves}), np.array([0, 600])
        assert tagger._decode(scores, begins, [600]) == [spans_of(path)]


def test_windows_of_several_lengths_are_read_together_as_if_alone():
    rng = np.random.default_rng(9)
    weights, codes, sizes = new_weights(22, TAGS), rng.integers(0, 22, (384, 9)), np.array([384, 384, 288, 288, 288, 192, 96, 96, 96])
    together = emissions(weights, codes, sizes)
    for i, size in enumerate(sizes):
        alone = emissions(weights, codes[:size, i : i + 1], sizes[i : i + 1])
        assert np.allclose(together[:size, :, i], alone[:, :, 0], atol=1e-5)


def test_both_directions_read_a_window_as_in_training():
    rng = np.random.default_rng(8)
    weights, codes = new_weights(22, TAGS), rng.integers(0, 22, (96, 5))
    x = weights["embed"][codes]
    states, _ = _lstm(np.stack([x, x[::-1]], 1), *(np.stack([weights[f"{side}_{k}"] for side in ("left", "right")]) for k in "wb"))
    expected = np.concatenate([states[:, 0], states[::-1, 1]], 2) @ weights["out"] + weights["bias"]
    assert np.allclose(emissions(weights, codes, np.full(5, 96)), expected.transpose(0, 2, 1), atol=1e-4)


def test_training_documents_of_a_large_table_are_the_first_of_all(spark):
    docs = spark.range(3000).selectExpr("id % 2900 AS doc_id", "concat('word', if(id % 7 = 0, ' 5', ''), if(id % 11 = 0, repeat(' x', 50), '')) AS text")
    for max_rows in (5, 60, 2000):
        order = (~F.col("text").rlike("[0-9@]"), F.xxhash64("doc_id"), "doc_id")
        expected = docs.filter(F.length("text") <= 60).orderBy(*order).limit(max_rows).select("doc_id").collect()
        assert training_ids(docs, max_rows, 60) == expected


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((300, 16))
    x[100:160] = x[:60] + 0.1 * rng.standard_normal((60, 16))
    x[200:230] = x[5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, []), (304, [1.0, 0.0])]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = np.array([found[i].n_links for i in range(300)])
    assert (got <= links).all() and got.sum() >= 0.9 * links.sum()
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(300, 305))


def test_vectors_of_a_pack_link_only_inside_their_buckets(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((1500, 8))
    x[700:] = x[:800] + 0.3 * rng.standard_normal((800, 8))
    x[1400:] = x[3] + 0.1 * rng.standard_normal((100, 8))
    ids = np.r_[np.arange(1490), np.arange(10)]
    rows = [(int(i), v.tolist()) for i, v in zip(ids, x)] + [(None, None), (1490, [1.0, None]), (1491, [])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    codes = table_codes(unit, *plan_tables(len(x), 0.9, 0.95))
    linked = (unit @ unit.T >= 0.9) & (codes[:, None] == codes).any(2) & (ids[:, None] != ids)
    expected = {i: int(linked[ids == i].sum()) for i in range(1490)} | {None: 0, 1490: 0, 1491: 0}
    assert {(r.vec_id, r.n_links) for r in found} == set(expected.items())
    assert len(found) == len(rows)


def test_single_precision_vectors_are_sent_as_they_are_with_the_same_result(spark, monkeypatch):
    rng = np.random.default_rng(7)
    x = rng.standard_normal((300, 8)).astype(np.float32)
    x[200:] = x[:100] + np.float32(0.2) * x[100:200]
    x[::50, 0] = -0.0
    rows = [(i % 290, v.tolist()) for i, v in enumerate(x)] + [(0, x[0].tolist()), (300, None), (301, [None, 1.0]), (302, [float("inf")]), (303, []), (304, [0.0])]
    single = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    sent = []
    monkeypatch.setattr(vectors_module, "materialise", lambda df: sent.append(dict(df.dtypes).get("vector")) or materialise(df))
    found = near_vectors(single)
    assert {*sent} - {None} == {"array<float>"}
    double = near_vectors(single.withColumn("embedding", F.col("embedding").cast("array<double>")))
    assert sorted(map(str, found.collect())) == sorted(map(str, double.collect()))


def test_only_wanted_pairs_are_compared_in_full():
    rng = np.random.default_rng(3)
    x = rng.standard_normal((400, 16)) + 3
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    i, j = linked_pairs(x, x, 0.9, lambda i, j: (i < j) & (i % 7 == j % 7))
    expected = np.argwhere(np.triu(x @ x.T >= 0.9, 1))
    expected = expected[expected[:, 0] % 7 == expected[:, 1] % 7]
    assert len(i) and np.array_equal(np.stack([i, j], 1), expected)


def test_language_model_base_score_and_gain(documents, texts):
    train = fold(F.col("doc_id"), 10) != 0
    rows = score_documents(documents, train).collect()
    split = [(t or "").encode().lower().split() + [None] for t in texts]
    counts = {}
    for i, words in enumerate(split):
        if zlib.crc32(str(i).encode()) % 10:
            for w in words:
                counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in rows:
        base = sum(np.log10((counts.get(w, 0) + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in split[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.train_tokens == total and r.n_tokens == len(split[r.doc_id])
        assert r.score < 0
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_tables_grow_with_customers():
    def one_by_one(n, fresh, rng):
        """Tables after full sweeps that take every customer away and seat each again."""
        tables, seats, found = [n], [0] * n, []
        for sweep in range(60):
            for customer in range(n):
                tables[seats[customer]] -= 1
                weights = [max(t - 0.8, 0) for t in tables] + [fresh]
                seats[customer] = rng.choices(range(len(weights)), weights)[0]
                if seats[customer] == len(tables):
                    tables.append(0)
                tables[seats[customer]] += 1
                if len(tables) > 2 * n:
                    kept = [i for i, t in enumerate(tables) if t]
                    seats = [kept.index(s) if tables[s] else 0 for s in seats]
                    tables = [tables[i] for i in kept]
            found.append(sum(t > 0 for t in tables))
        return np.mean(found[20:])

    for n in (20, 300):
        drawn = language_model.seat(np.full(500, n), np.full(500, 30.0), 0.8, np.random.default_rng(1).random(500)).mean()
        assert drawn == pytest.approx(one_by_one(n, 30.0, random.Random(2)), rel=0.06)
    words = np.full(50, 4000), np.zeros(50, int), np.array([1950.0]), np.full(50, 1 / 2000)
    assert language_model.seat_restaurants(*words, np.arange(50, dtype=np.uint64))[1][0] > 2000


def test_every_word_is_a_context_of_its_own(spark):
    rows = [(i, f"first{i % 5000} second{i % 5000}") for i in range(20000)]
    scores = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.lit(True))
    # (4 - 0.8) / (4 + 1) for the second word and for the end; the first is one of 5,000, within a factor of three.
    assert scores.agg(F.min("score")).first()[0] > np.log10(0.64**2 / 5000 / 3)


def test_scores_do_not_depend_on_the_number_of_tasks(spark, documents):
    name, found = "spark.sql.shuffle.partitions", []
    before = spark.conf.get(name)
    for parts in (3, 13):
        spark.conf.set(name, parts)
        found.append({r.doc_id: r.score for r in score_documents(documents, F.col("doc_id") % 5 != 0).collect()})
    spark.conf.set(name, before)
    assert found[0] == pytest.approx(found[1], rel=1e-4)


@pytest.mark.parametrize("fit, score, label", [(fit_toxicity, toxicity_score, "toxic"), (fit_quality, quality_score, "quality")])
def test_classifiers_on_held_out_documents(spark, data_dir, fit, score, label):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    model = fit(docs, labels.filter(fold(F.col("doc_id"), 3) != 1))
    held = docs.join(labels, "doc_id").filter(fold(F.col("doc_id"), 3) == 1)
    right = held.select(((score(held, model) >= 0.5) == (F.col(label) == 1)).cast("int").alias("r")).agg(F.avg("r")).first()[0]
    assert right > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(score(odd, model)).collect())


def test_chains_and_empty_tables(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(90, 91)], "a long, b long")
    assert {r.component for r in components(chain).collect()} == {0, 90}
    none = spark.createDataFrame([], "doc_id long, text string")
    for result in (similar_groups(none), remove_repeats(none), shard_documents(none), score_documents(none, F.lit(True)), pack(none, os.environ["TOKENIZER_DIR"])):
        assert result.count() == 0
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
