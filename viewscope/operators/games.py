"""The games dimension: cleaning, gaps, backfill, merge and name assignment.

Dimensions are small next to the broadcast facts (one row per game), so
joins against them are left to the planner: adaptive execution turns
them into broadcast joins when their measured size is under the
broadcast threshold and keeps a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewscope import functions as vf


def as_game_rows(games: DataFrame) -> DataFrame:
    """Accept games as ``id``/``name`` (landed) or ``game_id``/``game_name`` (cleaned)."""
    if "id" not in games.columns and "game_id" in games.columns:
        games = games.withColumnRenamed("game_id", "id")
    if "name" not in games.columns and "game_name" in games.columns:
        games = games.withColumnRenamed("game_name", "name")
    if "box_art_url" not in games.columns:
        games = games.withColumn("box_art_url", F.lit(None).cast("string"))
    return games


def clean_games(games: DataFrame) -> DataFrame:
    """``id``/``name`` rows to one ``(game_id, game_name)`` row per clean key.

    Keys lose a trailing '.0'; null or '' keys are dropped; a key with
    several names keeps the smallest by code point.  Names pass through.
    """
    games = as_game_rows(games)
    return (games.select(vf.normalize_key("id", nan_is_null=False).alias("game_id"), F.col("name").alias("game_name"))
                 .where(F.col("game_id").isNotNull())
                 .groupBy("game_id")
                 .agg(F.min("game_name").alias("game_name")))


def clean_game_rows(games: DataFrame) -> DataFrame:
    """Full game rows under clean keys, one per key.

    Among a key's rows: the smallest name, then the smallest
    box_art_url with nulls last.
    """
    games = as_game_rows(games)
    best = F.min(F.struct(
        F.col("name").alias("game_name"),
        F.col("box_art_url").isNull().alias("no_art"),
        F.col("box_art_url").alias("box_art_url"),
    ))
    return (games.select(vf.normalize_key("id").alias("game_id"), "name", "box_art_url")
                 .where(F.col("game_id").isNotNull())
                 .groupBy("game_id")
                 .agg(best.alias("best"))
                 .select("game_id", "best.game_name", "best.box_art_url"))


def with_clean_game_id(facts: DataFrame, raw_col: str = "game_id", nan_is_null: bool = True) -> DataFrame:
    """Replace the raw game key of broadcast rows by its clean form."""
    if raw_col not in facts.columns:
        raise ValueError(f"broadcast rows have no '{raw_col}' column to join games on")
    return facts.withColumn("game_id", vf.normalize_key(raw_col, nan_is_null))


def distinct_game_ids(facts: DataFrame) -> DataFrame:
    """Distinct non-null clean game keys used by broadcast rows."""
    return (with_clean_game_id(facts.select("game_id"))
            .where(F.col("game_id").isNotNull())
            .distinct())


def missing_game_ids(facts: DataFrame, games: DataFrame) -> DataFrame:
    """Clean keys used by broadcast rows that the cleaned dimension lacks."""
    return distinct_game_ids(facts).join(games.select("game_id"), "game_id", "left_anti")


def lookup_games(catalog_rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Catalog rows for the given keys; keys the catalog lacks give no row."""
    return catalog_rows.join(ids.select("game_id"), "game_id", "left_semi")


def backfill_games(facts: DataFrame, games: DataFrame, catalog: DataFrame) -> DataFrame:
    """The dimension extended with catalog names for keys the facts use but it lacks.

    ``games`` and ``catalog`` are cleaned ``(game_id, game_name)`` frames.
    """
    found = lookup_games(catalog, missing_game_ids(facts, games))
    return games.unionByName(found.select("game_id", "game_name"))


def naming_dimension(games: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Names for every key: the dimension first, then catalog keys it lacks.

    Joined to broadcast rows this gives the same names as the backfilled
    dimension, without a pass over the facts to find the keys they use.
    """
    if catalog is None:
        return games
    return games.unionByName(catalog.join(games.select("game_id"), "game_id", "left_anti")
                                    .select("game_id", "game_name"))


def merge_game_rows(existing: DataFrame, new: DataFrame) -> DataFrame:
    """One full row per clean key, an existing row always beating a new one.

    Both inputs are ``id``, ``name``, ``box_art_url`` rows.  Within each
    side a key keeps the smallest name, then the smallest box_art_url
    with nulls last.  Merging the same new rows again changes nothing.
    """
    existing, new = as_game_rows(existing), as_game_rows(new)
    tagged = (existing.select(F.lit(0).alias("side"), "id", "name", "box_art_url")
              .unionByName(new.select(F.lit(1).alias("side"), "id", "name", "box_art_url")))
    best = F.min(F.struct(
        F.col("side"),
        F.col("name").alias("game_name"),
        F.col("box_art_url").isNull().alias("no_art"),
        F.col("box_art_url").alias("box_art_url"),
    ))
    return (tagged.select(vf.normalize_key("id", nan_is_null=False).alias("game_id"), "side", "name", "box_art_url")
                  .where(F.col("game_id").isNotNull())
                  .groupBy("game_id")
                  .agg(best.alias("best"))
                  .select("game_id", "best.game_name", "best.box_art_url"))


def has_row_names(facts: DataFrame, name_col: str = "game_name") -> bool:
    """Whether any broadcast row carries a non-empty game name.

    The probe stops at the first such row, so it usually reads a single
    file split rather than the table.
    """
    if name_col not in facts.columns:
        return False
    return len(facts.select(name_col).where(F.length(name_col) > 0).take(1)) > 0


def assign_game_names(facts: DataFrame, names: DataFrame, use_row_names: bool | None = None) -> DataFrame:
    """Give every broadcast row a game name, deciding once for the whole table.

    ``facts`` carries clean ``game_id`` keys.  When any row has a
    non-empty ``game_name``, rows keep their own names and null or ''
    become 'Unknown', even where the dimension knows the key.  Otherwise
    each row takes its key's name from ``names``, else 'Unknown'.  The
    row count never changes (``names`` has one row per key).
    """
    if use_row_names is None:
        use_row_names = has_row_names(facts)
    if use_row_names:
        return facts.withColumn("game_name", vf.name_or_unknown("game_name"))
    ordered = facts.columns if "game_name" in facts.columns else facts.columns + ["game_name"]
    dim = names.select("game_id", F.col("game_name").alias("_dim_name"))
    base = facts.drop("game_name") if "game_name" in facts.columns else facts
    joined = base.join(dim, "game_id", "left")
    return (joined.withColumn("game_name", F.coalesce(F.col("_dim_name"), F.lit(vf.UNKNOWN_GAME)))
                  .select(*ordered))


def assign_game_names_per_unit(facts: DataFrame, names: DataFrame, unit: str) -> DataFrame:
    """As :func:`assign_game_names`, deciding separately for each value of ``unit``.

    The decision is one row per unit, sent to every task.  With an extract run
    each quarter of an hour that is about 35,000 rows a year.  Only rows of units
    without names of their own are joined to ``names``; the others stay where
    they are.  Adaptive execution skips a side that has no units.  Rows with a
    null ``unit`` take their names from ``names``.
    """
    flags = (facts.groupBy(F.col(unit).alias("_unit"))
                  .agg(F.bool_or(F.length("game_name") > 0).alias("_named"))
                  .select("_unit", (F.col("_unit").isNotNull() & F.coalesce("_named", F.lit(False))).alias("_named")))
    of_units = lambda chosen: facts.join(F.broadcast(flags.where(chosen)), F.col(unit).eqNullSafe(F.col("_unit")), "left_semi")
    return (assign_game_names(of_units(F.col("_named")), names, use_row_names=True)
            .unionByName(assign_game_names(of_units(~F.col("_named")), names, use_row_names=False)))
