"""The stages on a small corpus with odd rows. All addresses and texts are made up for the test."""

import os
import random
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline

COLUMNS = "doc_id long, text string, n_chars long, row_key string, spans int"


def prose(rng, n):
    return " ".join(f"w{rng.randrange(900)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(7)
    item, copied = prose(rng, 40), prose(rng, 80)
    texts = {1: copied, 2: f"{copied} more", 3: f"{prose(rng, 30)} {item}", 4: "", 5: None, 6: f"{prose(rng, 30)} a.b@mail.example {prose(rng, 5)}", 7: prose(rng, 3000)}
    rows = [*texts.items(), (1, copied), (None, f"{copied} else"), (None, f"{item} {prose(rng, 30)}"), (None, "alone"), (None, None)]
    folder = tempfile.mkdtemp(prefix="dialtrail-test-root-")
    spark.createDataFrame([(0, item), (1, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return spark.createDataFrame([(i, t, None if t is None else len(t), "x", 1) for i, t in rows], COLUMNS), folder


def test_one_of_each_group_stays_with_or_without_ids(spark, corpus):
    docs, folder = corpus
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted(r.doc_id for r in rows if r.doc_id) == [1, 3, 4, 5, 6, 7]
    assert sorted(len(r.text or "") > 9 for r in rows if r.doc_id is None) == [False, False, True]


def test_leaks_go_with_or_without_ids(spark, corpus):
    docs, folder = corpus
    rows = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder).collect()
    assert len(rows) == docs.count() - 2 and 3 not in {r.doc_id for r in rows}


def test_redaction_changes_only_texts_with_personal_data(spark, corpus):
    docs, folder = corpus
    redacted = corpus_pipeline.redact_personal_data(spark, docs, folder)
    assert redacted.columns == docs.columns
    before, after = ({r.doc_id: r for r in d.filter("doc_id > 1").collect()} for d in (docs, redacted))
    assert {i for i in before if before[i] != after[i]} == {6}
    assert "<email>" in after[6].text and after[6].n_chars == len(after[6].text) and after[6].spans == 1


def test_stages_take_an_empty_table(spark, corpus):
    docs, folder = corpus
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_benchmark_leaks, corpus_pipeline.redact_personal_data):
        assert stage(spark, docs.limit(0), folder).count() == 0
