"""Properties that hold whatever the partitioning and for every group."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from boxline import catalog
from boxline.names import GROUP_KEYS
from tests.conftest import data_root, rows_equal


def test_feature_table_does_not_depend_on_partitioning(spark):
    path = os.path.join(data_root(), "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = catalog.game_stats(spark, path).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = catalog.game_stats(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, message = rows_equal(one, seven, 9)
    assert ok, message


def test_ranks_run_one_to_n_within_each_season(spark):
    standings = catalog.season_standings(spark, os.path.join(data_root(), "odd"))
    bad = (standings.groupBy("PLAY_SEASON")
           .agg(F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"),
                F.count_distinct("rank").alias("d"))
           .where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))))
    assert bad.count() == 0


def test_additive_relatives_average_one(spark):
    stats = catalog.game_stats(spark, os.path.join(data_root(), "odd"))
    means = stats.groupBy(*GROUP_KEYS).agg(
        F.sum("points_relative").alias("s"), F.count(F.lit(1)).alias("n"),
        F.count("points_relative").alias("k"))
    rows = means.where(F.col("n") == F.col("k")).collect()
    assert rows and all(abs(r["s"] / r["n"] - 1.0) < 1e-9 for r in rows)


def test_deviance_shares_are_positive_and_bounded(spark):
    shares = catalog.feature_influence(spark, os.path.join(data_root(), "odd"))
    per_group = shares.groupBy(*GROUP_KEYS).agg(F.sum("variance_diff").alias("total"),
                                                 F.min("variance_diff").alias("lo"))
    assert per_group.where((F.col("lo") <= 0) | (F.col("total") > 100 + 1e-9)).count() == 0


def test_model_jobs_run_on_odd_rows(spark):
    path = os.path.join(data_root(), "odd")
    for job in [catalog.sequential_deviance, catalog.prediction_ability, catalog.win_loss_ttest_all_features,
                catalog.stepwise_regression, catalog.margin_regression, catalog.rank_regression,
                catalog.roc_auc, catalog.elastic_net_cv, catalog.cohort_frequency, catalog.top_features]:
        assert job(spark, path).count() > 0, job.__name__
