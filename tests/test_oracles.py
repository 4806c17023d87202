"""Every query with reference SQL matches DuckDB over the same raw tables."""

from __future__ import annotations

import os

import pytest

from boxline import catalog
from boxline.operators import cleaning, corrections, game_features, history, ingest, linear, pairs, quality, roc, seasons
from boxline.plans import checks
from tests.conftest import data_root, rows_equal

CASES = [
    ("box_score_ingest", catalog.box_score_ingest, ingest.BOX_SCORE_INGEST_SQL),
    ("games_ingest", catalog.games_ingest, ingest.GAMES_INGEST_SQL),
    ("team_dimension_load", catalog.team_dimension_load, ingest.TEAM_DIMENSION_SQL),
    ("player_stat_ingest", catalog.player_stat_ingest, ingest.PLAYER_STAT_INGEST_SQL),
    ("clean_box_scores", catalog.clean_box_scores, cleaning.CLEAN_BOX_SCORES_SQL),
    ("box_score_validation", catalog.box_score_validation, cleaning.BOX_SCORE_VALIDATION_SQL),
    ("team_game_totals", catalog.team_game_totals, game_features.TEAM_GAME_TOTALS_SQL),
    ("game_outcomes", catalog.game_outcomes, game_features.GAME_OUTCOMES_SQL),
    ("season_baselines", catalog.season_baselines, game_features.SEASON_BASELINES_SQL),
    ("team_season_stats", catalog.team_season_stats, game_features.TEAM_SEASON_STATS_SQL),
    ("game_stats", catalog.game_stats, game_features.GAME_STATS_SQL),
    ("player_season_stats", catalog.player_season_stats, seasons.PLAYER_SEASON_STATS_SQL),
    ("win_percentage", catalog.win_percentage, seasons.WIN_PERCENTAGE_SQL),
    ("home_away_records", catalog.home_away_records, seasons.HOME_AWAY_RECORDS_SQL),
    ("season_standings", catalog.season_standings, seasons.SEASON_STANDINGS_SQL),
    ("season_model_table", catalog.season_model_table, seasons.SEASON_MODEL_TABLE_SQL),
    ("extreme_seasons", catalog.extreme_seasons, seasons.EXTREME_SEASONS_SQL),
    ("delivery_log", catalog.delivery_log, quality.DELIVERY_LOG_SQL),
    ("team_code_validation", catalog.team_code_validation, quality.TEAM_CODE_VALIDATION_SQL),
    ("player_score_totals", catalog.player_score_totals, quality.PLAYER_SCORE_TOTALS_SQL),
    ("score_reconciliation", catalog.score_reconciliation, quality.SCORE_RECONCILIATION_SQL),
    ("season_roster", catalog.season_roster, quality.SEASON_ROSTER_SQL),
    ("roster_reconciliation", catalog.roster_reconciliation, quality.ROSTER_RECONCILIATION_SQL),
    ("roster_coverage", catalog.roster_coverage, quality.ROSTER_COVERAGE_SQL),
    ("orphan_box_scores", catalog.orphan_box_scores, quality.ORPHAN_BOX_SCORES_SQL),
    ("schedule_counts", catalog.schedule_counts, quality.SCHEDULE_COUNTS_SQL),
    ("schedule_imbalance", catalog.schedule_imbalance, quality.SCHEDULE_IMBALANCE_SQL),
    ("schedule_vs_calendar", catalog.schedule_vs_calendar, quality.SCHEDULE_VS_CALENDAR_SQL),
    ("expected_games_check", catalog.expected_games_check, quality.EXPECTED_GAMES_CHECK_SQL),
    ("feature_completeness", catalog.feature_completeness, quality.FEATURE_COMPLETENESS_SQL),
    ("opponent_pairs", catalog.opponent_pairs, pairs.OPPONENT_PAIRS_SQL),
    ("best_accuracy", catalog.best_accuracy, roc.BEST_ACCURACY_SQL),
    ("correlation_matrix", catalog.correlation_matrix, linear.CORRELATION_MATRIX_SQL),
    ("success_correlations", catalog.success_correlations, linear.SUCCESS_CORRELATIONS_SQL),
    ("box_score_corrections", catalog.box_score_corrections, corrections.BOX_SCORE_CORRECTIONS_SQL),
    ("standings_as_of", catalog.standings_as_of, history.STANDINGS_AS_OF_SQL),
    ("player_team_history", catalog.player_team_history, history.PLAYER_TEAM_HISTORY_SQL),
    ("quality_summary", catalog.quality_summary, checks.QUALITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck_for, folder, name, job, sql):
    path = os.path.join(data_root(), folder)
    result = job(spark, path)
    con = duck_for(path)
    expected = con.execute(sql).fetchall()
    assert result.columns == [d[0] for d in con.description]
    ok, message = rows_equal(result.collect(), expected)
    assert ok, f"{name} on {folder}: {message}"
