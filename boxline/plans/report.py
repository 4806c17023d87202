"""The per-team-season modelling report as one run.

Forward selection, the expensive step, runs once for every team of the
team dimension and modelled season; its result is written under the run's
folder (cutting lineage) and feeds the influence table, the selection and
cohort frequencies.  The win-versus-loss t-tests and their counts complete
the report.  The parts are returned as one long digest and, when an output
folder is given, written as tables of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.names import GROUP_KEYS, MODEL_FEATURES, MODEL_SEASONS, TTEST_FEATURES
from boxline.operators import grouped, ingest, pairs, seasons
from boxline.plans.inputs import Inputs
from boxline.session import scratch_dir

DIGEST_SCHEMA = "section string, cohort string, PLAY_SEASON string, TEAM string, feature string, value double"


def _digest(df: DataFrame, section: str, cohort, season, team, feature, value) -> DataFrame:
    def col(v):
        if v is None:
            return F.lit(None).cast("string")
        return F.col(v) if isinstance(v, str) else v
    return df.select(F.lit(section).alias("section"), col(cohort).alias("cohort"),
                     col(season).alias("PLAY_SEASON"), col(team).alias("TEAM"),
                     col(feature).alias("feature"), col(value).cast("double").alias("value"))


def modeling_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 20,
                    alpha: float = 0.05) -> DataFrame:
    """Influence table, selection and cohort frequencies, t-tests and counts."""
    inp = Inputs(spark, data_dir, pinned=True)
    work = out_dir or scratch_dir(spark, "modeling-report")
    accepted, _ = ingest.team_dimension(inp.raw("teams"))
    listed = accepted.select(F.col("prefix_2").alias("TEAM"))
    inp.game_stats().write.mode("overwrite").parquet(f"{work}/game_stats")
    every_team = spark.read.parquet(f"{work}/game_stats")
    stats = every_team.join(listed, "TEAM", "left_semi")
    grouped.forward_selection(stats, MODEL_FEATURES, MODEL_SEASONS).write.mode("overwrite").parquet(
        f"{work}/forward_selection")
    selection = spark.read.parquet(f"{work}/forward_selection")
    wins = seasons.win_percentage(stats)
    table = grouped.influence_table(selection, wins, MODEL_FEATURES)
    frequency = grouped.selection_frequency(table, MODEL_FEATURES)
    cohorts = grouped.cohort_frequency(table, seasons.extreme_seasons(wins, n, MODEL_SEASONS), MODEL_FEATURES)
    # Opponents count whether the team list has them or not.
    tests = pairs.win_loss_ttest(every_team, TTEST_FEATURES, MODEL_SEASONS).join(listed, "TEAM", "left_semi")
    counts = pairs.insignificant_count(tests, alpha)
    parts = {"influence_table": table, "selection_frequency": frequency, "cohort_frequency": cohorts,
             "win_loss_ttest": tests, "insignificant_count": counts}
    if out_dir:
        for name, df in parts.items():
            df.write.mode("overwrite").parquet(f"{work}/{name}")
        parts = {name: spark.read.parquet(f"{work}/{name}") for name in parts}
    influence_long = parts["influence_table"].select(*GROUP_KEYS, F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in MODEL_FEATURES + ["win_perc"]])))
    digest = [
        _digest(influence_long.where(F.col("value").isNotNull()), "influence_table", None,
                "PLAY_SEASON", "TEAM", "feature", "value"),
        _digest(parts["selection_frequency"], "selection_frequency", F.lit("all"), None, None, "feature", "share"),
        _digest(parts["cohort_frequency"], "cohort_frequency", "cohort", None, None, "feature", "share"),
        _digest(parts["win_loss_ttest"], "win_loss_ttest_p", None, "SEASON", "TEAM", "FEATURE", "P_VAL"),
        _digest(parts["insignificant_count"], "insignificant_count", None, None, None, "FEATURE", "insignificant"),
    ]
    out = digest[0]
    for d in digest[1:]:
        out = out.unionByName(d)
    return out
