"""Audience insight jobs: diversity, shares, trends, tags, title words and rankings."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewscope import functions as vf
from viewscope.operators import games as g
from viewscope.operators.game_report import known_games
from viewscope.operators.measures import top_k, top_k_per_group
from viewscope.operators.running import running_totals, store_in_order
from viewscope.plans.common import named_broadcasts
from viewscope.plans.history import broadcast_polls
from viewscope.session import new_run_dir
from viewscope.sources import landing

# A title word: a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"

HOURS_PER_POLL = 0.25
SKETCH_LOG_ENTRIES = 14


def game_diversity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC start hour: rows, and distinct named games other than 'Unknown'."""
    named = named_broadcasts(spark, data_dir, ["started_at"])
    timed = named.withColumn("start_utc", vf.parse_utc("started_at")).where(F.col("start_utc").isNotNull())
    return (timed.withColumn("hour_of_day", vf.utc_hour("start_utc"))
                 .groupBy("hour_of_day").agg(
                     F.count(F.lit(1)).alias("stream_count"),
                     F.count_distinct(F.when(F.col("game_name") != vf.UNKNOWN_GAME, F.col("game_name")))
                      .alias("distinct_games")))


def game_diversity_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broadcast language: rows, distinct clean game keys and distinct broadcasters.

    Rows are first reduced to (language, game, broadcaster) with a count,
    so the two distinct counts work on the reduced rows.
    """
    rows = landing.stream_snapshots(spark, data_dir).select(
        "language", vf.normalize_key("game_id").alias("game_key"), "user_id")
    reduced = rows.groupBy("language", "game_key", "user_id").agg(F.count(F.lit(1)).alias("rows"))
    return reduced.groupBy("language").agg(
        F.sum("rows").alias("stream_count"),
        F.count_distinct("game_key").alias("distinct_games"),
        F.count_distinct("user_id").alias("distinct_broadcasters"),
    )


def viewer_hours_by_game(spark: SparkSession, data_dir: str, poll_hours: float = 0.25) -> DataFrame:
    """Estimated hours watched per game, each poll standing for ``poll_hours`` of viewing."""
    polls = broadcast_polls(spark, data_dir).where(F.col("game_id").isNotNull())
    return polls.groupBy("game_id").agg(
        (F.sum("viewer_count") * F.lit(poll_hours)).alias("viewer_hours"),
        F.count_distinct("id").alias("broadcasts"),
        F.count(F.lit(1)).alias("polls"),
    )


def _daily_game_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    named = named_broadcasts(spark, data_dir, ["snapshot_ts"])
    return (named.withColumn("day", vf.utc_date("snapshot_ts"))
                 .groupBy("day", "game_name")
                 .agg(F.coalesce(F.sum("viewer_count"), F.lit(0)).cast("long").alias("total_viewers")))


def daily_game_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each game's share of the day's total audience, per UTC day of polling."""
    totals = _daily_game_totals(spark, data_dir)
    day_total = F.sum("total_viewers").over(Window.partitionBy("day"))
    share = F.when(day_total != 0, F.col("total_viewers") / day_total)
    return totals.withColumn("share", share).select("day", "game_name", "total_viewers", "share")


def rising_games(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per day, the ``n`` named games whose total audience grew most since the previous day."""
    totals = _daily_game_totals(spark, data_dir).where(F.col("game_name") != vf.UNKNOWN_GAME)
    previous = totals.select(F.date_add("day", 1).alias("day"), "game_name",
                             F.col("total_viewers").alias("prev_total"))
    joined = (totals.join(previous, ["day", "game_name"], "left")
                    .withColumn("prev_total", F.coalesce("prev_total", F.lit(0)).cast("long"))
                    .withColumn("increase", F.col("total_viewers") - F.col("prev_total")))
    ranked = top_k_per_group(joined, ["day"], [F.desc("increase"), F.asc("game_name")], n)
    return ranked.select("day", "rank", "game_name", "total_viewers", "prev_total", "increase")


def language_mix_by_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each named game, its rows per language and their share of the game's rows."""
    named = known_games(named_broadcasts(spark, data_dir, ["language"]))
    counts = named.groupBy("game_name", "language").agg(F.count(F.lit(1)).alias("stream_count"))
    game_rows = F.sum("stream_count").over(Window.partitionBy("game_name"))
    return counts.withColumn("share", F.col("stream_count") / game_rows)


def _tag_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per broadcast and distinct tag list, with its row count and audience.

    A broadcast usually keeps its tags across polls, so reducing first
    leaves far fewer lists to explode; the reduction combines map-side.
    """
    rows = landing.stream_snapshots(spark, data_dir).select("id", "viewer_count", "tags")
    clean = F.array_distinct(F.filter("tags", lambda t: t.isNotNull() & (F.length(t) > 0)))
    return (rows.withColumn("tags", clean).where(F.size("tags") > 0)
                .groupBy("id", "tags")
                .agg(F.count(F.lit(1)).alias("rows"), F.sum("viewer_count").alias("viewers")))


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, broadcasts and audience per tag (a tag counts once per row)."""
    exploded = _tag_lists(spark, data_dir).select("id", "rows", "viewers", F.explode("tags").alias("tag"))
    return exploded.groupBy("tag").agg(
        F.sum("rows").alias("stream_count"),
        F.count_distinct("id").alias("broadcasts"),
        F.sum("viewers").alias("total_viewers"),
    )


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different tags on the same row's list, with how many broadcasts carry both.

    Pairs are formed within one row's (short) tag list, never across rows.
    """
    rows = _tag_lists(spark, data_dir).select("id", F.array_sort("tags").alias("tags"))
    pairs = F.flatten(F.transform(
        "tags",
        lambda a, i: F.transform(F.slice("tags", i + 2, F.greatest(F.size("tags"), F.lit(1))),
                                 lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")))))
    exploded = rows.where(F.size("tags") >= 2).select("id", F.inline(pairs))
    return exploded.groupBy("tag_a", "tag_b").agg(F.count_distinct("id").alias("broadcasts"))


def title_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies in lower-cased titles: rows holding a word, and distinct broadcasts.

    Titles are first reduced to one row per broadcast and title with its
    row count, since a broadcast keeps its title over many polls; words
    are then extracted once per distinct title.
    """
    rows = landing.stream_snapshots(spark, data_dir).select("id", "title")
    titles = (rows.where(F.col("title").isNotNull())
                  .groupBy("id", "title").agg(F.count(F.lit(1)).alias("rows")))
    # The simple mapping of \u0130 is a plain i; lower() would add a combining dot.
    lowered = F.lower(F.translate("title", "\u0130", "i"))
    words = F.array_distinct(F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0))
    exploded = titles.select("id", "rows", F.explode(words).alias("word"))
    return exploded.groupBy("word").agg(
        F.sum("rows").alias("stream_count"),
        F.count_distinct("id").alias("broadcasts"),
    )


def broadcaster_ranking(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` broadcasters with the highest peak audience, ties by user_id."""
    rows = landing.stream_snapshots(spark, data_dir).select("user_id", "user_login", "id", "viewer_count")
    per_user = (rows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
                    F.max("viewer_count").alias("peak_viewers"),
                    F.count_distinct("id").alias("broadcasts"),
                    F.min("user_login").alias("user_login"))
                .where(F.col("peak_viewers").isNotNull()))
    ranked = top_k(per_user, [F.desc("peak_viewers"), F.asc("user_id")], n)
    return ranked.select("rank", "user_id", "user_login", "peak_viewers", "broadcasts")


def approx_distinct_broadcasters_by_game(spark: SparkSession, data_dir: str, log_entries: int = 14) -> DataFrame:
    """Distinct broadcasters per clean game key, estimated with theta sketches.

    A sketch keeps up to ``2**log_entries`` hashes, so it counts games with
    fewer broadcasters exactly and larger ones to within about 2 %.
    """
    rows = g.with_clean_game_id(landing.stream_snapshots(spark, data_dir).select("game_id", "user_id"))
    return rows.where(F.col("game_id").isNotNull()).groupBy("game_id").agg(
        F.count(F.lit(1)).alias("stream_count"),
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("user_id", log_entries)), F.lit(0)).alias("broadcasters_est"))


def approx_viewer_quantiles_by_game(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median, 90th and 99th percentile audience per named game.

    Each value is an observed audience whose rank is within n/accuracy of
    the exact one (exact for small games).
    """
    named = known_games(named_broadcasts(spark, data_dir)).where(F.col("viewer_count").isNotNull())
    qs = F.percentile_approx("viewer_count", [0.5, 0.9, 0.99], accuracy)
    return (named.groupBy("game_name").agg(F.count(F.lit(1)).alias("n"), qs.alias("qs"))
                 .select("game_name", "n", F.col("qs")[0].alias("p50"), F.col("qs")[1].alias("p90"),
                         F.col("qs")[2].alias("p99")))


def game_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per game and UTC day of polling, the poll with the most concurrent viewers of that game.

    Copies of a broadcast in one poll count once (its largest audience);
    games are clean keys, ties go to the earliest poll.
    """
    polls = broadcast_polls(spark, data_dir).where(F.col("game_id").isNotNull())
    per_poll = polls.groupBy("game_id", "snapshot_ts").agg(
        F.coalesce(F.sum("viewer_count"), F.lit(0)).cast("long").alias("concurrent"),
        F.count(F.lit(1)).alias("live"))
    best = F.max_by(F.struct("snapshot_ts", "concurrent", "live"),
                    F.struct(F.col("concurrent"), -F.unix_micros("snapshot_ts")))
    return (per_poll.withColumn("day", vf.utc_date("snapshot_ts"))
                    .groupBy("game_id", "day").agg(best.alias("b"))
                    .select("game_id", "day", "b.snapshot_ts", "b.concurrent", "b.live"))


def language_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC start hour, each language's share of the hour's rows and of its audience."""
    from viewscope.operators.calendar import timed_rows

    rows = timed_rows(landing.stream_snapshots(spark, data_dir).select("started_at", "language", "viewer_count"))
    counts = rows.groupBy("hour_of_day", "language").agg(
        F.count(F.lit(1)).alias("stream_count"),
        F.coalesce(F.sum("viewer_count"), F.lit(0)).cast("long").alias("total_viewers"))
    hour = Window.partitionBy("hour_of_day")
    hour_viewers = F.sum("total_viewers").over(hour)
    return counts.select(
        "hour_of_day", "language", "stream_count", "total_viewers",
        (F.col("stream_count") / F.sum("stream_count").over(hour)).alias("row_share"),
        F.when(hour_viewers != 0, F.col("total_viewers") / hour_viewers).alias("viewer_share"))


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audience by game, language and start hour, with the totals of every subset of the three.

    Rows are first reduced to broadcasts, which the subsets then share.
    Distinct broadcasts are counted as rows of each subset, not collected.
    """
    dims = {"game_name": "by_game", "language": "by_language", "hour_of_day": "by_hour"}
    rows = named_broadcasts(spark, data_dir, ["language", "started_at", "id"]).withColumn(
        "hour_of_day", vf.utc_hour(vf.parse_utc("started_at")))
    broadcasts = rows.groupBy(*dims, "id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("viewer_count").alias("counted"),
        F.sum("viewer_count").alias("viewers"), F.max("viewer_count").alias("most"))
    subsets = [[*subset, "id"] for size in range(len(dims) + 1) for subset in combinations(dims, size)]
    sums = [F.sum("rows").alias("rows"), F.sum("counted").alias("counted"), F.sum("viewers").alias("viewers"), F.max("most").alias("most")]
    cells = broadcasts.groupingSets(subsets, *dims, "id").agg(
        *[(F.grouping(c) == 0).alias(flag) for c, flag in dims.items()], *sums)
    totals = cells.groupBy(*dims.values(), *dims).agg(*sums, F.count("id").alias("broadcasts"))
    return totals.select(*dims.values(), *dims, F.col("rows").alias("stream_count"), "broadcasts",
                         F.try_divide("viewers", "counted").alias("avg_viewers"), F.col("viewers").alias("total_viewers"),
                         F.col("most").alias("max_viewers"))


def audience_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broadcasters from the most watched to the least, with the share of all viewer-hours down to each."""
    rows = landing.stream_snapshots(spark, data_dir)
    polls = rows.groupBy("snapshot_ts", "id").agg(F.min("user_id").alias("user_id"), F.max("viewer_count").alias("viewers"))
    hours = polls.groupBy("user_id").agg((F.coalesce(F.sum("viewers"), F.lit(0)) * HOURS_PER_POLL).alias("viewer_hours"))
    order = [F.desc("viewer_hours"), F.asc("user_id")]
    found = running_totals(store_in_order(hours, order, new_run_dir(spark, "viewer_hours")), order, "viewer_hours")
    return found.select(F.col("position").cast("long").alias("position"), "user_id", "viewer_hours", F.col("running").alias("cumulative_hours"),
                        F.when(F.col("all") > 0, F.col("running") / F.col("all")).alias("cumulative_share"))


def daily_broadcaster_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """One small summary of who broadcast per clean game key and UTC day; summaries can be merged and intersected."""
    rows = landing.stream_snapshots(spark, data_dir).select(
        vf.normalize_key("game_id").alias("game_id"), vf.utc_date("snapshot_ts").alias("day"), "user_id").where("game_id IS NOT NULL")
    return rows.groupBy("game_id", "day").agg(F.theta_sketch_agg("user_id", F.lit(SKETCH_LOG_ENTRIES)).alias("broadcasters"))


def broadcasters_between(sketches: DataFrame, days: list[int], name: str) -> DataFrame:
    """Per game and day, the merged summaries of the days from ``days[0]`` to ``days[1]`` before it."""
    ahead = F.explode(F.sequence(F.lit(days[0]), F.lit(days[1])))
    return (sketches.select("game_id", "day", "broadcasters", ahead.alias("ahead"))
                    .groupBy("game_id", F.date_add("day", F.col("ahead")).alias("day"))
                    .agg(F.theta_union_agg("broadcasters", F.lit(SKETCH_LOG_ENTRIES)).alias(name)))


def active_broadcasters(spark: SparkSession, data_dir: str, sketches_path: str | None = None) -> DataFrame:
    """Distinct broadcasters per game in the week up to each day, in the week before, and in both.

    All three are estimated from stored daily summaries, within about 2 % of
    the broadcasters of both weeks, and exact for fewer than 16,000.  With the
    ``sketches_path`` of summaries stored earlier, no broadcast row is read.
    """
    if sketches_path is None:
        sketches_path = new_run_dir(spark, "broadcaster_sketches")
        daily_broadcaster_sketches(spark, data_dir).write.parquet(sketches_path)
    sketches = spark.read.schema("game_id string, day date, broadcasters binary").parquet(sketches_path)
    found = (sketches.select("game_id", "day").join(broadcasters_between(sketches, [0, 6], "now"), ["game_id", "day"])
             .join(broadcasters_between(sketches, [7, 13], "before"), ["game_id", "day"], "left"))
    estimate = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    return found.select("game_id", "day", estimate("now").alias("this_week"), estimate("before").alias("week_before"),
                        estimate(F.theta_intersection("now", "before")).alias("returning"))
