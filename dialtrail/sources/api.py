"""Fetching the vendor feeds as a Spark data source, one partition per (feed, day).

``spark.read.format("callfeed")`` plans one input partition per requested feed
and day, so many days are fetched in parallel by the executors. Each partition
opens its own API session, requests the day's bounds ('yyyy-MM-dd 00:00:00' to
'yyyy-MM-dd 23:59:59'), closes the session in ``finally`` and yields the raw
responses. The transport (``https``, the live API) can be replaced in
``TRANSPORTS``. The password is read from an option and never logged or put into a row.
Responses that have already landed are read as the Parquet table that they are.

Because a task can be retried, fetched responses should be landed once and
all later work should read the landed table. :func:`land_responses` writes them
partitioned by (feed, request_day) with dynamic overwrite, so a rerun of a day
replaces that day instead of duplicating it.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
import urllib.request
from collections.abc import Iterator

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from dialtrail.functions.time import as_date, days_between
from dialtrail.plans.warehouse import Warehouse
from dialtrail.session import ship_package
from dialtrail.sources.tables import read_table

FEED_PATHS = {"calls": "v1/call/", "campaigns": "v1/ac/", "sites": "v1/site/"}
FETCHED_SCHEMA = (
    "response_id bigint, feed string, request_day date, page int, date_from string, date_till string, "
    "http_status int, received_at timestamp_ntz, body string"
)


class DayRequest(InputPartition):
    def __init__(self, feed: str, day: str):
        super().__init__((feed, day))
        self.feed = feed
        self.day = day


def request_bounds(day: dt.date) -> tuple[str, str]:
    text = day.isoformat()
    return f"{text} 00:00:00", f"{text} 23:59:59"


def response_key(feed: str, day: dt.date, page: int, received_at: dt.datetime) -> int:
    """A stable id for a fetched response, from what identifies it."""
    return xxhash.xxh64_intdigest(f"{feed}|{day}|{page}|{received_at.isoformat()}") & 0x7FFFFFFFFFFFFFFF


class HttpsTransport:
    """The live API over HTTPS: a session per partition, closed when the partition ends."""

    def __init__(self, options: dict[str, str]):
        base = options.get("url", "")
        if not base.startswith("https://"):
            raise ValueError("the API url must use https")
        self.base = base.rstrip("/") + "/"
        self.login = options.get("login", "")
        self._password = options.get("password", "")
        self.timeout = float(options.get("timeout", "120"))
        self.session_key: str | None = None

    def _get(self, path: str, params: dict[str, str]) -> tuple[int, str]:
        url = self.base + path + "?" + urllib.parse.urlencode(params)
        req = urllib.request.Request(url, headers={"Accept": "application/json"})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")

    def open(self) -> None:
        status, body = self._get("login/", {"login": self.login, "password": self._password})
        data = json.loads(body) if status == 200 else {}
        key = (data.get("data") or {}).get("session_key") if data.get("success") else None
        if not key:
            raise RuntimeError(f"login failed with HTTP status {status}")
        self.session_key = key

    def close(self) -> None:
        if self.session_key:
            self._get("logout/", {"session_key": self.session_key})
            self.session_key = None

    def fetch(self, feed: str, day: dt.date) -> Iterator[tuple]:
        date_from, date_till = request_bounds(day)
        params = {"session_key": self.session_key or ""}
        if feed == "calls":
            params.update(date_from=date_from, date_till=date_till)
        status, body = self._get(FEED_PATHS[feed], params)
        received = dt.datetime.now().replace(tzinfo=None)
        yield (response_key(feed, day, 1, received), feed, day, 1, date_from, date_till, status, received, body)


TRANSPORTS = {"https": HttpsTransport}


class FeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = dict(options)

    def partitions(self) -> list[InputPartition]:
        feeds = [f.strip() for f in self.options.get("feeds", "calls,campaigns,sites").split(",") if f.strip()]
        days = days_between(self.options["first"], self.options["last"])
        return [DayRequest(feed, d.isoformat()) for d in days for feed in feeds]

    def read(self, partition: DayRequest) -> Iterator[tuple]:
        transport = TRANSPORTS[self.options.get("transport", "https")](self.options)
        transport.open()
        try:
            yield from transport.fetch(partition.feed, dt.date.fromisoformat(partition.day))
        finally:
            transport.close()


class FeedSource(DataSource):
    """``spark.read.format("callfeed")`` with options ``first``, ``last``, ``feeds`` and ``transport``."""

    @classmethod
    def name(cls) -> str:
        return "callfeed"

    def schema(self) -> str:
        return FETCHED_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return FeedReader(self.options)


def fetch_feeds(spark: SparkSession, first: str, last: str, **options: str) -> DataFrame:
    """Raw responses of every feed and day in ``first``..``last``, fetched in parallel."""
    ship_package(spark)
    spark.dataSource.register(FeedSource)
    reader = spark.read.format("callfeed").option("first", first).option("last", last)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def land_responses(responses: DataFrame, path: str) -> None:
    """Land fetched responses once: a rerun of a (feed, day) replaces it."""
    (
        responses.withColumn("_feed", F.col("feed"))
        .withColumn("_day", F.col("request_day"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_feed", "_day")
        .parquet(path)
    )


def fetch_feeds_job(spark: SparkSession, root: str, first: str = "2025-04-18", last: str = "2025-05-01", warehouse: Warehouse | None = None) -> DataFrame:
    """Land every response of a range of days once, from a table in which files picked up twice repeat."""
    warehouse = warehouse or Warehouse.fresh(spark, "fetch_feeds")
    responses = read_table(spark, root, "feed_responses").where(F.col("request_day").between(F.lit(as_date(first)), F.lit(as_date(last))))
    target = warehouse.path("landing")
    land_responses(responses.dropDuplicates(["response_id"]), target)
    return spark.read.parquet(target).drop("_feed", "_day")
