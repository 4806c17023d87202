"""ROC curves, AUC and best cut-off accuracy from class counts per score.

Scores are first reduced to (score, positives, negatives) by a partially
aggregated ``groupBy``.  Per-group curves then need only a window
partitioned by the group.  The whole-table curve must not run an
unpartitioned window (one task): scores are cut into as many ranges as there
are shuffle partitions, at approximate quantiles, running counts are taken
within each range in parallel, and the totals of the higher ranges, one row
for each range, are broadcast as offsets.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxline.names import GROUP_KEYS


def class_counts(scored: DataFrame, score: str, label: str, keys: list[str]) -> DataFrame:
    """(keys, threshold, pos, neg) for rows with a non-null score."""
    return (scored.where(F.col(score).isNotNull() & ~F.isnan(F.col(score)))
            .groupBy(*keys, F.col(score).cast("double").alias("threshold"))
            .agg(F.count_if(F.col(label) == 1).alias("pos"),
                 F.count_if(F.col(label) != 1).alias("neg")))


def best_accuracy(table: DataFrame, score: str = "shots_perc", label: str = "Is_Winner",
                  keys: list[str] | None = None) -> DataFrame:
    """Per group: rows, the best accuracy of any cut-off 'score >= c', and the AUC.

    The cut-off above every score (predict no wins) is included.  AUC counts
    tied (win, loss) pairs as one half and is NULL without both classes.
    """
    keys = keys or GROUP_KEYS
    counts = class_counts(table, score, label, keys)
    desc = Window.partitionBy(*keys).orderBy(F.desc("threshold")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    curve = (counts
             .withColumn("tp", F.sum("pos").over(desc))
             .withColumn("fp", F.sum("neg").over(desc))
             .withColumn("P", F.sum("pos").over(whole))
             .withColumn("N", F.sum("neg").over(whole)))
    correct = F.col("tp") + (F.col("N") - F.col("fp"))
    above = F.col("tp") - F.col("pos")
    agg = curve.groupBy(*keys).agg(
        (F.first("P") + F.first("N")).alias("rows"),
        F.greatest(F.max(correct), F.first("N")).alias("best_correct"),
        F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("auc_num"),
        F.first("P").alias("P"), F.first("N").alias("N"))
    return agg.select(
        *keys, "rows",
        (F.col("best_correct") / F.col("rows")).alias("accuracy"),
        F.try_divide(F.col("auc_num"), F.when((F.col("P") > 0) & (F.col("N") > 0),
                                              F.col("P").cast("double") * F.col("N"))).alias("auc"))


def roc_curve(scored: DataFrame, score: str = "probability", label: str = "Is_Winner") -> DataFrame:
    """Confusion counts, sensitivity and specificity at every distinct score.

    The class counts are checkpointed to the shared checkpoint folder: both
    the quantile pass that places the range edges and the curve itself read
    them, and neither recomputes the scoring upstream.
    """
    counts = class_counts(scored, score, label, []).checkpoint()
    buckets = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    splits = counts.approxQuantile(
        "threshold", [i / buckets for i in range(1, buckets)], 1.0 / (4 * buckets))
    # The edge at one half serves tables with fewer than two distinct scores.
    edges = sorted({-float("inf"), 0.5, *splits, float("inf")})
    bucketed = Bucketizer(splits=edges, inputCol="threshold", outputCol="bucket").transform(counts)
    within = Window.partitionBy("bucket").orderBy(F.desc("threshold")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = (bucketed.withColumn("tp_in", F.sum("pos").over(within))
             .withColumn("fp_in", F.sum("neg").over(within)))
    totals = bucketed.groupBy("bucket").agg(F.sum("pos").alias("bp"), F.sum("neg").alias("bn"))
    higher = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals
               .withColumn("op", F.coalesce(F.sum("bp").over(higher), F.lit(0)))
               .withColumn("on", F.coalesce(F.sum("bn").over(higher), F.lit(0)))
               .withColumn("P", F.sum("bp").over(Window.partitionBy()))
               .withColumn("N", F.sum("bn").over(Window.partitionBy()))
               .select("bucket", "op", "on", "P", "N"))
    curve = local.join(F.broadcast(offsets), "bucket")
    tp = (F.col("op") + F.col("tp_in")).cast("bigint")
    fp = (F.col("on") + F.col("fp_in")).cast("bigint")
    out = curve.select(
        "threshold", "pos", "neg", tp.alias("tp"), fp.alias("fp"),
        (F.col("N") - fp).cast("bigint").alias("tn"), (F.col("P") - tp).cast("bigint").alias("fn"))
    return out.select(
        "threshold", "tp", "fp", "tn", "fn",
        F.try_divide(F.col("tp").cast("double"), F.when(F.col("tp") + F.col("fn") > 0,
                                                       F.col("tp") + F.col("fn"))).alias("sensitivity"),
        F.try_divide(F.col("tn").cast("double"), F.when(F.col("tn") + F.col("fp") > 0,
                                                       F.col("tn") + F.col("fp"))).alias("specificity"),
        "pos", "neg")


def roc_auc(curve: DataFrame) -> DataFrame:
    """Area under the curve: share of (positive, negative) pairs ranked right, ties half."""
    above = F.col("tp") - F.col("pos")
    agg = curve.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                    F.sum(F.col("neg") * (above + F.col("pos") / 2.0)).alias("num"))
    pos = F.coalesce(F.col("positives"), F.lit(0)).cast("bigint")
    neg = F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint")
    return agg.select(pos.alias("positives"), neg.alias("negatives"),
                      F.try_divide(F.col("num"), F.when((pos > 0) & (neg > 0), pos.cast("double") * neg)).alias("auc"))


def _best_accuracy_sql() -> str:
    from boxline.operators.game_features import GAME_STATS_WITH
    return GAME_STATS_WITH + """,
scored AS (
  SELECT PLAY_SEASON, TEAM, shots_perc AS s, Is_Winner AS y FROM game_stats
  WHERE shots_perc IS NOT NULL AND NOT isnan(shots_perc)
),
cuts AS (
  SELECT DISTINCT PLAY_SEASON, TEAM, s AS c FROM scored
  UNION ALL SELECT DISTINCT PLAY_SEASON, TEAM, 'infinity'::DOUBLE FROM scored
),
accuracy AS (
  SELECT k.PLAY_SEASON, k.TEAM, k.c,
    sum(CASE WHEN (r.s >= k.c AND r.y = 1) OR (r.s < k.c AND r.y <> 1) THEN 1 ELSE 0 END) AS correct,
    count(*) AS n
  FROM cuts k JOIN scored r ON k.PLAY_SEASON = r.PLAY_SEASON AND k.TEAM = r.TEAM
  GROUP BY k.PLAY_SEASON, k.TEAM, k.c
),
pair_auc AS (
  SELECT w.PLAY_SEASON, w.TEAM,
    avg(CASE WHEN w.s > l.s THEN 1.0 WHEN w.s = l.s THEN 0.5 ELSE 0.0 END) AS auc
  FROM scored w JOIN scored l ON w.PLAY_SEASON = l.PLAY_SEASON AND w.TEAM = l.TEAM
  WHERE w.y = 1 AND l.y <> 1
  GROUP BY w.PLAY_SEASON, w.TEAM
)
SELECT a.PLAY_SEASON, a.TEAM, CAST(max(a.n) AS BIGINT) AS rows, max(a.correct / a.n) AS accuracy,
  any_value(p.auc) AS auc
FROM accuracy a LEFT JOIN pair_auc p ON a.PLAY_SEASON = p.PLAY_SEASON AND a.TEAM = p.TEAM
GROUP BY a.PLAY_SEASON, a.TEAM"""


# Reference SQL (DuckDB dialect) for best_accuracy on shots_perc, by brute force:
# every cut-off is tried and every (win, loss) pair is compared.
BEST_ACCURACY_SQL = _best_accuracy_sql()
