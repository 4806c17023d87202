"""The data-quality digest: every check over one snapshot of the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxline.operators import cleaning, ingest, quality
from boxline.plans.inputs import Inputs

CHECK_NAMES = ["schedule_imbalance", "schedule_vs_calendar", "score_reconciliation",
               "orphan_box_scores", "team_code_validation", "box_score_validation",
               "roster_unmatched", "roster_per_missing"]


def quality_summary(inp: Inputs, current_box: DataFrame | None = None,
                    current_games: DataFrame | None = None) -> DataFrame:
    """One row per check with its number of findings, computed in one job.

    The counts are one-row aggregates combined with ``unionByName``, so Spark
    plans them together and reuses the shared scans and shuffles.
    """
    box = current_box if current_box is not None else inp.current_box()
    games = current_games if current_games is not None else inp.current_games()
    counts = quality.schedule_counts(games)
    roster = quality.roster_reconciliation(quality.season_roster(box, games),
                                           ingest.normalised_player_stat(inp.raw("player_stat")))
    parts = {
        "schedule_imbalance": quality.schedule_imbalance(counts),
        "schedule_vs_calendar": quality.schedule_vs_calendar(counts, games, inp.raw("seasons")),
        "score_reconciliation": quality.score_reconciliation(quality.player_score_totals(box), games),
        "orphan_box_scores": quality.orphan_box_scores(box, inp.raw("games")),
        "box_score_validation": cleaning.box_score_validation(box),
        "roster_unmatched": quality.roster_unmatched(roster),
    }
    rows = [df.agg(F.count(F.lit(1)).alias("findings")).select(F.lit(name).alias("check_name"), "findings")
            for name, df in parts.items()]
    codes = quality.team_code_validation(inp.raw("box_scores"), inp.raw("games"), inp.raw("player_stat"),
                                         inp.raw("teams"))
    rows.append(codes.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("findings"))
                .select(F.lit("team_code_validation").alias("check_name"), "findings"))
    rows.append(roster.agg(F.count_if(F.col("PER").isNull()).alias("findings"))
                .select(F.lit("roster_per_missing").alias("check_name"), "findings"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _quality_summary_sql() -> str:
    from boxline.operators import cleaning as c, quality as q
    arms = [f"SELECT 'schedule_imbalance' AS check_name, CAST(count(*) AS BIGINT) AS findings FROM ({q.SCHEDULE_IMBALANCE_SQL})",
            f"SELECT 'schedule_vs_calendar', CAST(count(*) AS BIGINT) FROM ({q.SCHEDULE_VS_CALENDAR_SQL})",
            f"SELECT 'score_reconciliation', CAST(count(*) AS BIGINT) FROM ({q.SCORE_RECONCILIATION_SQL})",
            f"SELECT 'orphan_box_scores', CAST(count(*) AS BIGINT) FROM ({q.ORPHAN_BOX_SCORES_SQL})",
            f"SELECT 'team_code_validation', CAST(coalesce(sum(rows), 0) AS BIGINT) FROM ({q.TEAM_CODE_VALIDATION_SQL})",
            f"SELECT 'box_score_validation', CAST(count(*) AS BIGINT) FROM ({c.BOX_SCORE_VALIDATION_SQL})",
            f"SELECT 'roster_unmatched', CAST(count(*) AS BIGINT) FROM ({q.ROSTER_RECONCILIATION_SQL}) "
            "WHERE NAME IS NULL OR (GP IS NULL AND PER IS NULL)",
            f"SELECT 'roster_per_missing', CAST(per_missing AS BIGINT) FROM ({q.ROSTER_COVERAGE_SQL})"]
    return "\nUNION ALL\n".join(arms)


# Reference SQL (DuckDB dialect) for quality_summary.
QUALITY_SUMMARY_SQL = _quality_summary_sql()
