"""Per-caller sequences: sessions, callbacks after missed calls, and identity groups.

One caller number can hold a large share of all calls, so no operator here
puts all of one number's calls into one window. Sessions and callbacks are
computed inside (number, time bucket) groups, and only a small per-bucket
summary (one row per number and bucket) carries state across bucket edges.
Identity groups are the connected components of links between the first calls
of shared identifiers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtrail.llm.components import components
from dialtrail.sinks.store import materialise

SECONDS_PER_DAY = 86400


def _seconds(ts: str) -> F.Column:
    """Whole seconds since 1970-01-01 of a zone-free time without fractions."""
    c = F.col(ts)
    return F.unix_date(F.to_date(c)).cast("long") * SECONDS_PER_DAY + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def _distinct_contacts(calls: DataFrame) -> DataFrame:
    """One row per non-NULL contact id, the copy with the smallest ``call_key``; NULL ids all stay."""
    others = [c for c in calls.columns if c not in ("id", "call_key")]
    first = calls.where(F.col("id").isNotNull()).groupBy("id").agg(F.min_by(F.struct(*others), "call_key").alias("first"))
    with_id = first.select("id", "first.*")
    return with_id.unionByName(calls.where(F.col("id").isNull()).drop("call_key"))


def one_row_per_contact(calls: DataFrame, *columns: str) -> DataFrame:
    """``id``, ``call_key`` and ``columns`` of each contact's stored row with the smallest ``call_key``.

    Rows with a NULL or 0 id are contacts of their own, and are keys of their own in the shuffle.
    """
    alone = F.when(F.coalesce("id", F.lit(0)) == 0, F.col("call_key"))
    first = calls.groupBy("id", alone.alias("alone")).agg(F.min(F.struct("call_key", *columns)).alias("first"))
    return first.select("id", "first.*")


def caller_sessions(calls: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """Sessions of each caller: a call more than ``gap_minutes`` after the previous one starts a new one."""
    gap = gap_minutes * 60
    bucket_s = bucket_minutes * 60
    base = _distinct_contacts(
        calls.where(F.col("numa").isNotNull() & (F.col("numa") != "") & F.col("call_ts").isNotNull()).select("call_key", "id", "numa", "call_ts")
    ).select("numa", "call_ts", _seconds("call_ts").alias("t"))
    base = base.withColumn("bucket", F.floor(F.col("t") / bucket_s))

    in_bucket = Window.partitionBy("numa", "bucket").orderBy("t")
    local = base.withColumn("prev_t", F.lag("t").over(in_bucket))

    summary = base.groupBy("numa", "bucket").agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    by_bucket = Window.partitionBy("numa").orderBy("bucket")
    summary = summary.withColumn("prev_bucket_last", F.lag("last_t").over(by_bucket))

    starts = local.join(summary.select("numa", "bucket", "prev_bucket_last"), ["numa", "bucket"])
    previous = F.coalesce(F.col("prev_t"), F.col("prev_bucket_last"))
    starts = starts.withColumn("is_start", previous.isNull() | (F.col("t") - previous > gap))

    # The latest session start at or before each call, first within its bucket ...
    upto = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    marked = starts.withColumn("local_start", F.max(F.when(F.col("is_start"), F.col("t"))).over(upto))
    # ... and otherwise carried in from the last earlier bucket that has a start.
    bucket_starts = marked.groupBy("numa", "bucket").agg(F.max(F.when(F.col("is_start"), F.col("t"))).alias("last_start"))
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_starts.withColumn("carried_start", F.max("last_start").over(earlier)).select("numa", "bucket", "carried_start")
    assigned = marked.join(carried, ["numa", "bucket"]).withColumn(
        "session_t", F.coalesce(F.col("local_start"), F.col("carried_start"))
    )
    sessions = assigned.groupBy("numa", "session_t").agg(
        F.min("call_ts").alias("session_start"), F.max("call_ts").alias("session_end"), F.count(F.lit(1)).alias("calls")
    )
    return sessions.select("numa", "session_start", "session_end", "calls")


def missed_call_callbacks(calls: DataFrame, within_seconds: int = SECONDS_PER_DAY, carry: Sequence[str] = ()) -> DataFrame:
    """For each missed call, the earliest later answered call of the same number within a day.

    Calls are grouped by (number, day). A callback lies in the missed call's day
    or the next one, so the candidate is the first answered call later in the
    same day, else the first answered call of the next day, checked against the
    time limit. Ties in time go to the smallest ``call_key``. Columns named in
    ``carry`` are kept from each missed call, after the four result columns.
    """
    timed = calls.where(F.col("call_ts").isNotNull() & F.col("numa").isNotNull() & (F.col("numa") != "")).select(
        "call_key", "numa", "status", _seconds("call_ts").alias("t"), *carry
    )
    timed = timed.withColumn("day_n", F.floor(F.col("t") / SECONDS_PER_DAY)).where(F.col("status").isin("lost", "normal"))
    answered = F.when(F.col("status") == "normal", F.struct(F.col("t"), F.col("call_key")))
    later_same_day = Window.partitionBy("numa", "day_n").orderBy(-F.col("t")).rangeBetween(Window.unboundedPreceding, -1)
    with_next = timed.withColumn("same_day", F.min(answered).over(later_same_day)).where(F.col("status") == "lost")

    first_of_day = (
        timed.where(F.col("status") == "normal")
        .groupBy("numa", "day_n")
        .agg(F.min(F.struct(F.col("t"), F.col("call_key"))).alias("next_day"))
        .withColumn("day_n", F.col("day_n") - 1)
    )
    joined = with_next.join(first_of_day, ["numa", "day_n"], "left")
    candidate = F.coalesce(F.col("same_day"), F.col("next_day"))
    joined = joined.withColumn("_cand", candidate)
    ok = F.col("_cand").isNotNull() & (F.col("_cand.t") - F.col("t") <= within_seconds)
    return joined.select(
        "call_key",
        "numa",
        F.when(ok, F.col("_cand.call_key")).alias("callback_key"),
        F.when(ok, F.col("_cand.t") - F.col("t")).cast("long").alias("delay_seconds"),
        *carry,
    )


def callback_service_levels(calls: DataFrame) -> DataFrame:
    """Per site and day of the missed call: missed calls, those called back, within 15 minutes and
    within an hour, and the mean delay of the callbacks.

    Built on :func:`missed_call_callbacks` with the site and day carried from
    each missed call, so nothing joins back to the calls; the rollup is a
    partial aggregate per (site, day).
    """
    callbacks = missed_call_callbacks(calls, carry=("site_id", "call_day"))
    delay = F.col("delay_seconds")
    return callbacks.groupBy("site_id", "call_day").agg(
        F.count(F.lit(1)).alias("missed"),
        F.count("callback_key").alias("called_back"),
        F.count_if(delay <= 15 * 60).alias("within_15_minutes"),
        F.count_if(delay <= 60 * 60).alias("within_1_hour"),
        F.avg(delay).alias("mean_delay_seconds"),
    )


def visitor_identity_components(calls: DataFrame) -> DataFrame:
    """Connected groups of calls that share a caller number, visitor id or analytics client id.

    The first call of each identifier stands for it. Identifiers of one call only
    link nothing and are left out. Each call then links the first calls of its
    identifiers with one another, and only those links, far fewer than the calls,
    go through the rounds that find connected groups; every call follows the first
    call it hangs on. A very common identifier is pre-aggregated in every task.
    """
    ident = F.array_compact(
        F.array(
            *[
                F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value")))
                for kind, c in (("numa", "numa"), ("visitor", "visitor_id"), ("client", "ua_client_id"))
            ]
        )
    )
    edges = calls.select("call_key", F.explode(ident).alias("ident")).select("call_key", "ident.*")
    firsts = edges.groupBy("kind", "value").agg(F.min("call_key").alias("first"), F.max("call_key").alias("last")).where("first < last")
    hung = edges.join(firsts.drop("last"), ["kind", "value"]).groupBy("call_key")
    homes = materialise(hung.agg(F.min("first").alias("home"), F.collect_set("first").alias("firsts")))
    links = homes.select(F.explode("firsts").alias("a"), F.col("home").alias("b")).where("a > b")
    groups = components(links).withColumnRenamed("node", "home")
    labels = homes.select("call_key", "home").join(groups, "home", "left").select("call_key", F.coalesce("component", "home").alias("label"))
    all_calls = calls.select("call_key").join(labels, "call_key", "left").select(
        "call_key", F.coalesce("label", "call_key").alias("component_key")
    )
    sizes = all_calls.groupBy("component_key").agg(F.count(F.lit(1)).alias("component_size"))
    return all_calls.join(sizes, "component_key").select("call_key", "component_key", "component_size")


def stored_copies(calls: DataFrame) -> DataFrame:
    """The rows of contacts stored more than once: ``call_key, call_day, kept, link``.

    The row with the smallest ``call_key`` is kept. Its ``link`` is its own or, without one, that of the
    first dropped copy that has one. Rows with a NULL id are no copies.
    """
    rows = calls.where(F.col("id").isNotNull()).select("id", "call_key", "call_day", "erp_call_id")
    repeated = rows.groupBy("id").agg(
        F.min("call_key").alias("first"), F.min_by("erp_call_id", F.when(F.col("erp_call_id").isNotNull(), F.col("call_key"))).alias("fill"), F.count(F.lit(1)).alias("n")
    ).where("n > 1")
    kept = F.col("call_key") == F.col("first")
    return rows.join(repeated, "id").select("call_key", "call_day", kept.alias("kept"), F.coalesce("erp_call_id", "fill").alias("link"))


def without_copies(calls: DataFrame, copies: DataFrame) -> DataFrame:
    """``calls`` without the dropped ``copies``; kept rows have their link."""
    known = calls.join(copies.select("call_key", "kept", "link"), "call_key", "left").where(F.coalesce("kept", F.lit(True)))
    return known.withColumn("erp_call_id", F.coalesce("erp_call_id", "link")).drop("kept", "link")
