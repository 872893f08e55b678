"""Ad labels, click conversions and search phrases, against plain Python."""

from collections import defaultdict
from decimal import Decimal
from urllib.parse import unquote_to_bytes

from pyspark.sql import functions as F

from dialtrail.functions.text import normalise_term
from dialtrail.functions.urls import query_parameters, query_value
from dialtrail.operators.ad_clicks import AD_LABELS, recovered_labels
from dialtrail.plans import advertising, reports
from dialtrail.plans.warehouse import Warehouse
from dialtrail.session import new_run_dir
from dialtrail.sources.tables import read_calls, table_path


def test_parameter_values_of_odd_addresses(spark):
    cases = {
        "http://a/?gclid=1#?gclid=2": "1",
        "http://a/#x?gclid=2": None,
        "http://a/?x=1&gclid=&gclid=b+c%20d": "b c d",
        "http://a/?Gclid=1&gclid2=3&xgclid=4": None,
        "http://a/?gclid=%D0%BF%d1%80": "пр",
        "http://a/?gclid=%D0&gclid=ok": "ok",
        "http://a/?gclid=%zz&gclid=%+1&gclid=%4&gclid=a=b?c": "a=b?c",
        "http://a/?gclid=%ED%A0%80&gclid=%C0%AF": None,
        "http://a/?gclid=%EF%BF%BD\N{REPLACEMENT CHARACTER}": "\N{REPLACEMENT CHARACTER}" * 2,
        "http://a/?gclid=%F0%EF%BF%BD": None,
        "http://a/?gclid=%20": " ",
        "http://a/?gclid": None,
        "http://a/?": None,
        "http://a/": None,
        "http://a/?" + "x=1&" * 5000 + "gclid=" + "%41" * 5000: "A" * 5000,
        None: None,
    }
    rows = spark.createDataFrame([(url,) for url in cases], "url string")
    found = rows.select("url", query_value(query_parameters("url"), "gclid").alias("v")).collect()
    assert {r.url: r.v for r in found} == cases


def plain_labels(row):
    """The labels a call gains, read with Python's own decoder."""
    query = (row.page_url or "").partition("#")[0].partition("?")[2]
    gained = {}
    for part in query.split("&"):
        name, _, value = part.partition("=")
        if name in AD_LABELS and not row[name] and name not in gained:
            try:
                text = unquote_to_bytes(value.replace("+", " ")).decode()
            except UnicodeDecodeError:
                continue
            if text:
                gained[name] = text
    return gained


def test_labels_are_recovered_once_and_other_rows_stay(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    warehouse = Warehouse(new_run_dir(spark, "labels"))
    found = {r.call_key: r for r in advertising.recover_ad_labels(spark, root, warehouse).collect()}
    before = {r.call_key: r for r in read_calls(spark, root).collect()}
    want = {key: gained for key, r in before.items() if (gained := plain_labels(r))}
    assert found.keys() == want.keys() and want
    for key, gained in want.items():
        assert found[key].filled == [label for label in AD_LABELS if label in gained]
        assert all(found[key][label] == gained.get(label, before[key][label]) for label in AD_LABELS)
    written = spark.read.parquet(warehouse.calls)
    assert recovered_labels(written).count() == 0
    for row in written.collect():
        old = before[row.call_key].asDict()
        assert {k: v for k, v in row.asDict().items()} == old | want.get(row.call_key, {})


def test_every_priced_call_is_uploaded_or_explained(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        warehouse = Warehouse(new_run_dir(spark, "conversions"))
        rows = advertising.export_click_conversions(spark, root, warehouse=warehouse).collect()
        for kind in ("gclid", "yclid"):
            uploaded = spark.read.option("header", True).csv(warehouse.path(f"conversions_{kind}"))
            assert uploaded.count() == sum(r.click_kind == kind for r in rows)
        left = spark.read.parquet(warehouse.path("unreported_sales")).collect()
        priced = {r.call_key for r in read_calls(spark, root).where("sale_cost <> ''").collect()}
        assert {r.call_key for r in left} | {r.call_key for r in rows} == priced
        assert not {r.call_key for r in left} & {r.call_key for r in rows}
        assert all(r.reason for r in left)


def test_phrases_count_each_call_once(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = read_calls(spark, root).select("id", "call_key", "sale_cost", normalise_term("search_query").alias("term")).orderBy("call_key").collect()
    first = {}
    for r in rows:
        first.setdefault(r.id or ("own", r.call_key), r)
    want = defaultdict(lambda: [0, 0, Decimal(0)])
    for r in first.values():
        words = r.term.split(" ") if r.term else []
        cost = (r.sale_cost or "").replace(" ", "").replace(",", ".")
        for phrase in {" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}:
            want[phrase][0] += 1
            if cost:
                want[phrase][1] += 1
                want[phrase][2] += Decimal(cost)
    found = reports.search_phrase_value(spark, root).collect()
    assert {r.phrase: [r.calls, r.sales, r.revenue] for r in found} == dict(want)
    assert len(found) == len(want) and all(r.words == len(r.phrase.split(" ")) for r in found)
