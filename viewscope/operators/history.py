"""Broadcast history across polls: deduplication, upserts and per-broadcast views.

The landing re-delivers files and shifts pages, so one broadcast can
appear several times in one poll.  Most views first reduce to one row
per (snapshot_ts, id), in tasks that each hold whole broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewscope import functions as vf
from viewscope.operators.tasks import spread
from viewscope.sources.days import read_days, update_days

POLL_KEY = ["snapshot_ts", "id"]
HISTORY_COLUMNS = ["snapshot_ts", "id", "landed_at", "viewer_count", "game_id"]
HISTORY_SCHEMA = "snapshot_ts timestamp, id string, landed_at timestamp, viewer_count long, game_id string"


def dedupe_polls(rows: DataFrame, with_game: bool = False) -> DataFrame:
    """One row per (snapshot_ts, id): the largest non-null audience and the copy count.

    With ``with_game``, also the smallest non-null clean game key among
    the copies.  A broadcast's polls lie in one task, which suits what
    follows per broadcast, and tasks stay small however many rows there are.
    """
    measures = [F.max("viewer_count").alias("viewer_count"), F.count(F.lit(1)).alias("copies")]
    if with_game:
        measures.append(F.min(vf.normalize_key("game_id")).alias("game_id"))
    return spread(rows, "id").groupBy(*POLL_KEY).agg(*measures)


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Per (snapshot_ts, id), the row with the greatest landed_at, then the largest audience.

    Null audiences lose to any number.  Reducing this way is idempotent
    and order-free, which makes merging replays and late landings safe.
    """
    best = F.max(F.struct("landed_at", "viewer_count", "game_id"))
    return (rows.groupBy(*POLL_KEY).agg(best.alias("b"))
                .select(*POLL_KEY, "b.landed_at", "b.viewer_count", "b.game_id"))


def merge_history(spark: SparkSession, target: str, batch: DataFrame) -> None:
    """Merge one landing batch into the history table at ``target``.

    Only the days that the batch's polls belong to are written anew.  Adding
    the same rows again changes nothing for readers.
    """
    update_days(latest_per_key(batch.select(*HISTORY_COLUMNS)), target, HISTORY_SCHEMA, "snapshot_ts", latest_per_key)


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """The history table: of each (snapshot_ts, id), the row that landed last in any batch."""
    return read_days(spark, target, HISTORY_SCHEMA)


def latest_state(rows: DataFrame) -> DataFrame:
    """The most recent state per broadcast id: newest poll, then landing, then audience."""
    best = F.max(F.struct("snapshot_ts", "landed_at", "viewer_count", "user_id", "game_id", "title"))
    return (rows.where(F.col("id").isNotNull()).groupBy("id").agg(best.alias("b"))
                .select("id", "b.snapshot_ts", "b.viewer_count", "b.user_id", "b.game_id", "b.title"))


def broadcast_lifetimes(polls: DataFrame) -> DataFrame:
    """Per broadcast: first and last poll, polls seen, peak and mean audience.

    ``polls`` has one row per (snapshot_ts, id).
    """
    return polls.groupBy("id").agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.count("snapshot_ts").alias("polls"),
        F.max("viewer_count").alias("peak_viewers"),
        F.avg("viewer_count").alias("avg_viewers"),
    )


def streamer_growth(rows: DataFrame) -> DataFrame:
    """Day-over-day change in each broadcaster's peak audience (UTC days of polling)."""
    daily = (rows.where(F.col("user_id").isNotNull())
                 .withColumn("day", vf.utc_date("snapshot_ts"))
                 .groupBy("user_id", "day").agg(F.max("viewer_count").alias("peak_viewers")))
    w = Window.partitionBy("user_id").orderBy("day")
    with_prev = daily.withColumns({"prev_day": F.lag("day").over(w), "prev_peak": F.lag("peak_viewers").over(w)})
    growth = F.when(F.col("prev_peak") != 0,
                    (F.col("peak_viewers") - F.col("prev_peak")) / F.col("prev_peak") * 100)
    return with_prev.withColumn("growth_pct", growth.cast("double")).select(
        "user_id", "day", "peak_viewers", "prev_day", "prev_peak", "growth_pct")


def previous_count(polls: DataFrame) -> DataFrame:
    """Add ``prev_count``: the audience at the same broadcast's previous poll.

    A broadcast has one row per poll while it is live, so its rows sort quickly.
    """
    return polls.withColumn("prev_count", F.lag("viewer_count").over(Window.partitionBy("id").orderBy("snapshot_ts")))


def viewer_spikes(polls: DataFrame, factor: int = 5, floor: int = 10) -> DataFrame:
    """Polls where a broadcast's audience is at least ``factor`` times its previous poll's.

    Only polls with a count take part, and the previous count must be at
    least ``floor``.
    """
    counted = polls.where(F.col("viewer_count").isNotNull()).select("id", "snapshot_ts", "viewer_count")
    with_prev = previous_count(counted)
    return (with_prev.where((F.col("prev_count") >= floor) &
                            (F.col("viewer_count") >= F.col("prev_count") * factor))
                     .select("id", "snapshot_ts", "prev_count", "viewer_count"))


def poll_totals(polls: DataFrame) -> DataFrame:
    """Per poll: live broadcasts and concurrent viewers (0 when no counts)."""
    return polls.groupBy("snapshot_ts").agg(
        F.count(F.lit(1)).alias("live"),
        F.coalesce(F.sum("viewer_count"), F.lit(0)).cast("long").alias("concurrent"),
    )


def concurrent_peak(totals: DataFrame) -> DataFrame:
    """Per UTC day, the poll with the most concurrent viewers, earliest on ties."""
    day = totals.withColumn("day", vf.utc_date("snapshot_ts"))
    best = F.max_by(F.struct("snapshot_ts", "concurrent", "live"),
                    F.struct(F.col("concurrent"), -F.unix_micros("snapshot_ts")))
    return day.groupBy("day").agg(best.alias("b")).select("day", "b.snapshot_ts", "b.concurrent", "b.live")


def new_broadcasters(rows: DataFrame) -> DataFrame:
    """Per UTC day, active broadcasters split into first-time and returning."""
    user_days = (rows.where(F.col("user_id").isNotNull())
                     .select("user_id", vf.utc_date("snapshot_ts").alias("day")).distinct())
    first = user_days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    flagged = user_days.join(first, "user_id")
    return (flagged.groupBy("day").agg(
                F.count(F.lit(1)).alias("active"),
                F.count_if(F.col("day") == F.col("first_day")).alias("new"))
            .withColumn("returning", F.col("active") - F.col("new")))


def poll_sequence(polls: DataFrame) -> DataFrame:
    """Each distinct poll time with the next one (``next_ts``, null for the last).

    Polls are ordered within their UTC day; a day's last poll takes the
    first poll of the next day that has polls, from a one-row-per-day
    summary, so no step orders more than a day of polls or one row per day.
    """
    day = polls.withColumn("_day", vf.utc_date("snapshot_ts"))
    in_day = day.withColumn("_next", F.lead("snapshot_ts").over(Window.partitionBy("_day").orderBy("snapshot_ts")))
    firsts = (day.groupBy("_day").agg(F.min("snapshot_ts").alias("_first"))
                 .withColumn("_carry", F.lead("_first").over(Window.orderBy("_day")))
                 .select("_day", "_carry"))
    return (in_day.join(firsts, "_day", "left")
                  .select("snapshot_ts", F.coalesce("_next", "_carry").alias("next_ts")))


def snapshot_churn(rows: DataFrame) -> DataFrame:
    """Between consecutive polls: broadcasts live, appeared, disappeared and stayed.

    A broadcast's polls, copies left out, meet in one task, where each is
    compared with the broadcast's next one.  All counts follow from how many
    broadcasts a poll has and how many of them stay for the next.  The poll
    sequence, about 35,000 rows a year, goes to every task.
    """
    sequence = poll_sequence(rows.select("snapshot_ts").distinct())
    polls = rows.where(F.col("id").isNotNull()).groupBy("id").agg(F.collect_set("snapshot_ts").alias("polls"))
    present = polls.select("id", F.explode("polls").alias("snapshot_ts")).join(F.broadcast(sequence), "snapshot_ts")
    next_seen = F.lead("snapshot_ts").over(Window.partitionBy("id").orderBy("snapshot_ts"))
    counts = present.withColumn("stays", next_seen == F.col("next_ts")).groupBy("snapshot_ts", "next_ts").agg(
        F.count(F.lit(1)).alias("live"), F.count_if("stays").alias("staying"))
    # Each poll's counts belong to itself and, as those from before, to the next.
    none = F.lit(0).cast("long")
    both = F.array(F.struct("snapshot_ts", "live", none.alias("before"), none.alias("stayed")),
                   F.struct(F.col("next_ts").alias("snapshot_ts"), none.alias("live"), F.col("live").alias("before"), F.col("staying").alias("stayed")))
    totals = counts.select(F.inline(both)).groupBy("snapshot_ts").agg(*[F.sum(c).alias(c) for c in ["live", "before", "stayed"]])
    prev = sequence.select(F.col("next_ts").alias("snapshot_ts"), F.col("snapshot_ts").alias("prev_snapshot_ts")) \
                   .where(F.col("snapshot_ts").isNotNull())
    return (prev.join(totals, "snapshot_ts", "left").fillna(0, ["live", "before", "stayed"])
                .select("snapshot_ts", "prev_snapshot_ts", "live", (F.col("live") - F.col("stayed")).alias("appeared"),
                        (F.col("before") - F.col("stayed")).alias("disappeared"), "stayed"))


def totals_as_known(rows: DataFrame) -> DataFrame:
    """Per UTC day of polls and day of landing: the day's broadcasts and audience as known by then.

    A later copy of a broadcast's poll adds only what it exceeds the earlier
    ones by, so each landing day is worked out from its own new rows, and the
    running totals go over one row per landing day.
    """
    landed = (rows.withColumns({"day": vf.utc_date("snapshot_ts"), "known_on": vf.utc_date("landed_at")})
                  .groupBy("day", "known_on", *POLL_KEY).agg(F.max("viewer_count").alias("viewer_count")))
    earlier = Window.partitionBy("day", *POLL_KEY).orderBy("known_on")
    known = F.max("viewer_count").over(earlier)
    before = F.max("viewer_count").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    viewers = landed.select("day", "known_on", (F.coalesce(known, F.lit(0)) - F.coalesce(before, F.lit(0))).alias("viewers"),
                            F.lit(0).alias("broadcasts"))
    first_seen = landed.groupBy("day", "id").agg(F.min("known_on").alias("known_on")).select(
        "day", "known_on", F.lit(0).cast("long").alias("viewers"), F.lit(1).alias("broadcasts"))
    added = viewers.unionByName(first_seen).groupBy("day", "known_on").agg(
        F.sum("broadcasts").alias("broadcasts"), F.sum("viewers").alias("viewers"))
    by_then = Window.partitionBy("day").orderBy("known_on")
    totals = added.select("day", "known_on", F.sum("broadcasts").over(by_then).alias("broadcasts"),
                          F.sum("viewers").over(by_then).alias("total_viewers"), F.sum("viewers").over(Window.partitionBy("day")).alias("final"))
    return totals.select("day", "known_on", "broadcasts", "total_viewers",
                         F.when(F.col("final") != 0, F.col("total_viewers") / F.col("final")).alias("share"))
