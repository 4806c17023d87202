"""Column names and feature lists of the basketball tables.

The statistical operators know nothing about basketball; this module holds
the domain vocabulary they are called with.
"""

# The sixteen additive team-game totals and the cleaned column each sums.
TOTALS = [
    ("o_rebounds", "OREB"), ("d_rebounds", "DREB"), ("rebounds", "REB"), ("assists", "AST"),
    ("steals", "STL"), ("blocks", "BLK"), ("turnovers", "TO"), ("fouls", "PF"),
    ("plus_minus", "PLUS_MINUS"), ("points", "PTS"), ("good_shots", "good_shots"),
    ("shots", "shots"), ("good_three_points", "good_3_points"),
    ("three_points_shots", "three_points_shots"), ("good_FT_points", "good_FT_points"),
    ("FT_shots", "FT_shots"),
]
TOTAL_NAMES = [name for name, _ in TOTALS]

# Shooting rates: (rate, made total, attempted total).
RATES = [
    ("shots_perc", "good_shots", "shots"),
    ("three_shots_perc", "good_three_points", "three_points_shots"),
    ("FT_perc", "good_FT_points", "FT_shots"),
]
RATE_NAMES = [name for name, _, _ in RATES]

# Team-season average column of each total.
SEASON_AVG_NAMES = {
    "o_rebounds": "avg_o_rebounds", "d_rebounds": "avg_d_rebounds", "rebounds": "avg_rebounds",
    "assists": "avg_assists", "steals": "avg_steals", "blocks": "avg_blocks",
    "turnovers": "avg_turnovers", "fouls": "avg_fouls", "plus_minus": "avg_plus_minus",
    "points": "avg_points", "good_shots": "avg_good_shots", "shots": "avg_shots",
    "good_three_points": "avg_good_3_points", "three_points_shots": "avg_3_points_shots",
    "good_FT_points": "avg_good_FT_points", "FT_shots": "avg_FT_shots",
}
RANK_FEATURES = [SEASON_AVG_NAMES[name] for name in TOTAL_NAMES]

GAME_KEYS = ["PLAY_SEASON", "GAME_ID", "TEAM"]
GROUP_KEYS = ["PLAY_SEASON", "TEAM"]

# The 47 columns of the team-game feature table, in order.
GAME_STATS_COLUMNS = (
    ["PLAY_SEASON", "GAME_ID", "TEAM", "Is_Hosting", "Is_Winner", "game_diff"]
    + TOTAL_NAMES + RATE_NAMES + ["points_std", "minutes_std", "Players_counter"]
    + [f"{name}_relative" for name in TOTAL_NAMES + RATE_NAMES]
)

# Numeric columns of the feature table from game_diff on (42).
CORR_COLUMNS = GAME_STATS_COLUMNS[5:]

# Whole-table win model: the totals without plus_minus.
WIN_FEATURES = [name for name in TOTAL_NAMES if name != "plus_minus"]

# Whole-table margin model.
MARGIN_FEATURES = WIN_FEATURES + ["shots_perc", "three_shots_perc", "FT_perc", "points_std"]

# Candidate features of the per-team-season win models, in selection order.
MODEL_FEATURES = [
    "o_rebounds", "d_rebounds", "assists", "steals", "blocks", "turnovers", "fouls",
    "shots_perc", "three_shots_perc", "FT_perc", "shots", "three_points_shots", "FT_shots",
    "points_std", "minutes_std", "Players_counter",
    "o_rebounds_relative", "d_rebounds_relative", "assists_relative", "steals_relative",
    "blocks_relative", "turnovers_relative", "fouls_relative", "shots_relative",
    "three_points_shots_relative", "FT_shots_relative", "shots_perc_relative",
    "three_shots_perc_relative", "FT_perc_relative",
]

# Features entered in fixed order by the sequential deviance table.
SEQUENTIAL_FEATURES = [
    "o_rebounds", "d_rebounds", "assists", "steals", "blocks", "turnovers", "fouls",
    "shots_perc", "three_shots_perc", "FT_perc",
]

# Seasons the per-team-season models cover.
MODEL_SEASONS = ["2011/2012", "2012/2013", "2013/2014", "2014/2015", "2015/2016"]

# Features of the report's win-versus-loss t-tests.
TTEST_FEATURES = ["d_rebounds", "shots_perc"]

# Team-season averages correlated with the season win rate.
SUCCESS_FEATURES = ["avg_assists", "avg_fouls", "avg_points", "avg_plus_minus"]

# Features that tell whether a team-game's box score is plausible.
BOX_FEATURES = ["o_rebounds", "d_rebounds", "assists", "steals", "blocks", "turnovers", "fouls", "shots_perc", "three_shots_perc",
                "FT_perc", "shots", "three_points_shots", "FT_shots"]
