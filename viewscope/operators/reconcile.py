"""What differs between versions of a table, and between landings of the same broadcasts."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

LANDINGS = ["csv", "flat", "pages"]


def changed_rows(rows: DataFrame, versions: DataFrame, version: str, key: str) -> DataFrame:
    """What each version of a table changed against the one before, with repeated rows counted.

    ``rows`` holds the rows of all versions, those of one ``key`` in one task
    if they are not to be shuffled again; ``versions`` has every version once,
    with the one that follows as ``next_ts``, and is sent to every task.  One
    row per version and distinct row whose number of copies changed, with
    ``copies_before``, ``copies_after`` and ``change``: 'added' or 'removed' if the
    other version has no row of that ``key``, else 'changed'.  Adding up the
    differences from the first version on gives any later one.
    """
    columns = [c for c in rows.columns if c != version]
    # Each row counts in its own version and, as one from before, in the next.
    counted = F.filter(F.array(F.struct(F.col(version).alias("_at"), F.lit(0).alias("_before"), F.lit(1).alias("_after")),
                               F.struct(F.col("next_ts").alias("_at"), F.lit(1).alias("_before"), F.lit(0).alias("_after"))),
                       lambda x: (x["_after"] == 1) | x["_at"].isNotNull())
    both = (rows.join(F.broadcast(versions), version, "left").select(*columns, F.inline(counted))
                .withColumnRenamed("_at", version).groupBy(version, *columns)
                .agg(F.sum("_before").alias("copies_before"), F.sum("_after").alias("copies_after")))
    of_key = Window.partitionBy(version, key)
    change = (F.when(F.sum("copies_before").over(of_key) == 0, "added")
               .when(F.sum("copies_after").over(of_key) == 0, "removed").otherwise("changed"))
    return (both.withColumn("change", change).where("copies_before != copies_after")
                .select(version, "change", "copies_before", "copies_after", *columns))


def compare_landings(seen: DataFrame) -> DataFrame:
    """Per poll and broadcaster: the landings that lack it, and the fields on which those that have it disagree.

    ``seen`` has the columns of :func:`viewscope.operators.timeline.sightings`.
    Each landing stands for its greatest audience and its least other values.
    One aggregation compares all landings, so no join is needed and a null
    broadcaster is one like any other.
    """
    least = {"game_id": F.min, "language": F.min, "started_at": F.min, "viewer_count": F.max}
    of = lambda landing, c: F.when(F.col("source") == landing, F.col(c))
    sums = [F.bool_or(F.col("source") == landing).alias(landing) for landing in LANDINGS]
    sums += [choose(of(landing, c)).alias(f"{landing}_{c}") for c, choose in least.items() for landing in LANDINGS]
    found = seen.groupBy("snapshot_ts", "user_id").agg(*sums)

    def differs(c: str) -> Column:
        pairs = [F.col(a) & F.col(b) & ~F.col(f"{a}_{c}").eqNullSafe(F.col(f"{b}_{c}")) for a, b in combinations(LANDINGS, 2)]
        return pairs[0] | pairs[1] | pairs[2]

    return found.select("snapshot_ts", "user_id",
                        F.array_compact(F.array(*[F.when(~F.col(x), F.lit(x)) for x in LANDINGS])).alias("missing_from"),
                        F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in least])).alias("differing"))
