"""What each corrected delivery of a box score changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxline.operators.ingest import DELIVERY_KEY
from boxline.sources import BOX_SCORES_SCHEMA

LINE_COLUMNS = [f.name for f in BOX_SCORES_SCHEMA.fields if f.name not in (*DELIVERY_KEY, "loaded_at")]


def box_score_corrections(box_scores: DataFrame) -> DataFrame:
    """Lines that only one of two successive deliveries of a team-game has.

    Lines are equal if all columns but the load time are, null equal to null.
    A line is added if the delivery before its own lacks it and removed if the
    next one does, so an altered line gives one row of each.  Both windows
    use the same shuffle by team-game, which holds a few dozen lines for each
    delivery; team-games delivered once are dropped after the first.
    """
    team_game = Window.partitionBy(*DELIVERY_KEY)
    same_line = Window.partitionBy(*DELIVERY_KEY, *LINE_COLUMNS).orderBy("loaded_at")
    times = F.array_sort(F.collect_set("loaded_at").over(team_game))
    lines = (box_scores.withColumn("times", times).where(F.size("times") > 1)
             .dropDuplicates([*DELIVERY_KEY, *LINE_COLUMNS, "loaded_at"])
             .withColumn("place", F.array_position("times", F.col("loaded_at")).cast("int"))
             .withColumn("seen_before", F.lag("loaded_at").over(same_line))
             .withColumn("seen_next", F.lead("loaded_at").over(same_line)))
    previous, following = F.get("times", F.col("place") - 2), F.get("times", F.col("place"))
    changes = F.array(
        F.when(previous.isNotNull() & ~previous.eqNullSafe(F.col("seen_before")),
               F.struct(previous.alias("previous_loaded_at"), F.col("loaded_at"), F.lit("added").alias("change"))),
        F.when(following.isNotNull() & ~following.eqNullSafe(F.col("seen_next")),
               F.struct(F.col("loaded_at").alias("previous_loaded_at"), following.alias("loaded_at"), F.lit("removed").alias("change"))))
    return (lines.select(*DELIVERY_KEY, F.explode(F.array_compact(changes)).alias("c"), *LINE_COLUMNS)
            .select(*DELIVERY_KEY, "c.previous_loaded_at", "c.loaded_at", "c.change", *LINE_COLUMNS))


_LINE = ", ".join(f'd."{c}"' for c in LINE_COLUMNS)

# Reference SQL (DuckDB dialect): the lines of each delivery compared as sets with those of the one before.
BOX_SCORE_CORRECTIONS_SQL = f"""
WITH steps AS (
  SELECT game_id, team, loaded_at, lag(loaded_at) OVER (PARTITION BY game_id, team ORDER BY loaded_at) AS previous_loaded_at
  FROM (SELECT DISTINCT game_id, team, loaded_at FROM box_scores)
),
later AS (
  SELECT s.game_id, s.team, s.previous_loaded_at, s.loaded_at, {_LINE}
  FROM steps s JOIN box_scores d ON d.game_id = s.game_id AND d.team = s.team AND d.loaded_at = s.loaded_at
  WHERE s.previous_loaded_at IS NOT NULL
),
earlier AS (
  SELECT s.game_id, s.team, s.previous_loaded_at, s.loaded_at, {_LINE}
  FROM steps s JOIN box_scores d ON d.game_id = s.game_id AND d.team = s.team AND d.loaded_at = s.previous_loaded_at
)
SELECT game_id, team, previous_loaded_at, loaded_at, 'added' AS change, * EXCLUDE (game_id, team, previous_loaded_at, loaded_at)
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT game_id, team, previous_loaded_at, loaded_at, 'removed', * EXCLUDE (game_id, team, previous_loaded_at, loaded_at)
FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)"""
