"""Typed player rows from current box-score text, and the quarantine list.

Cleaning is one filter and one projection over the current rows: no
shuffle, no Python.  A line is kept when its minutes read as a finite
number greater than two, which drops did-not-play notes, clock text and
team-total lines (their minutes are NULL).
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxline.functions.columns import (
    NUMBER_PATTERN, is_made_attempted, is_number, made_and_attempted, read_number, read_numbers, strip_space,
)

# Minutes a line needs, strictly more than this, to count as played.
MIN_MINUTES = 2.0

# Typed name of each plain stat column.
PLAIN_STATS = {"oreb": "OREB", "dreb": "DREB", "reb": "REB", "ast": "AST", "stl": "STL",
               "blk": "BLK", "tov": "TO", "pf": "PF", "plus_minus": "PLUS_MINUS", "pts": "PTS"}

# Made and attempted names of each 'made-attempted' column.
SPLIT_STATS = {"fg": ("good_shots", "shots"), "fg3": ("good_3_points", "three_points_shots"),
               "ft": ("good_FT_points", "FT_shots")}

CLEAN_COLUMNS = (["GAME_ID", "TEAM", "NAME", "ID", "MIN"]
                 + [name for pair in SPLIT_STATS.values() for name in pair]
                 + list(PLAIN_STATS.values()) + ["loaded_at"])


def has_played() -> Column:
    """Whether the player of a box row played more than two minutes."""
    return F.coalesce(read_number("min") > MIN_MINUTES, F.lit(False))


def played(current: DataFrame) -> DataFrame:
    """Current box rows of players who played more than two minutes."""
    return current.where(has_played())


def clean_box_scores(current: DataFrame, unplayed: bool = False) -> DataFrame:
    """Typed player rows: one per played line of the current box scores.

    With ``unplayed``, the other lines are kept too, with neither name nor numbers.
    """
    texts = {"MIN": F.col("min")}
    for raw, names in SPLIT_STATS.items():
        texts |= dict(zip(names, made_and_attempted(raw)))
    texts |= {typed: F.col(raw) for raw, typed in PLAIN_STATS.items()}
    name, numbers = strip_space("name"), read_numbers(list(texts.values()))
    if unplayed:
        current = current.withColumn("has_played", has_played())
        name, numbers = F.when(F.col("has_played"), name), F.when(F.col("has_played"), numbers)
    else:
        current = played(current)
    lines = current.select(
        F.col("game_id").alias("GAME_ID"),
        F.col("team").alias("TEAM"),
        name.alias("NAME"),
        F.col("player_id").alias("ID"),
        numbers.alias("numbers"),
        F.col("loaded_at"),
    )
    return lines.select("GAME_ID", "TEAM", "NAME", "ID", *[F.get("numbers", F.lit(i)).alias(name) for i, name in enumerate(texts)],
                        "loaded_at")


def box_score_validation(current: DataFrame) -> DataFrame:
    """One row per played current value that cannot be read as a number.

    'made-attempted' columns must be two numbers joined by one '-'; the
    others must read as a number.  The failing values of a row are built as
    an array and exploded in place, so the check is a single narrow pass.
    Lines without a failing value, nearly all, are filtered out before: a filter runs
    as generated code, the functions on arrays don't.
    """
    readable = {raw: is_made_attempted(raw) if raw in SPLIT_STATS else is_number(raw) for raw in [*SPLIT_STATS, *PLAIN_STATS]}
    checks = [F.struct(F.lit(raw).alias("column_name"), F.col(raw).alias("value"), ok.alias("ok")) for raw, ok in readable.items()]
    failures = F.filter(F.array(*checks), lambda s: ~s["ok"])
    return (played(current).where(~reduce(and_, readable.values()))
            .select("game_id", "team", "player_id", "name", F.explode(failures).alias("f"))
            .select("game_id", "team", "player_id", "name",
                    F.col("f.column_name").alias("column_name"), F.col("f.value").alias("value")))


def number_sql(expr: str) -> str:
    """DuckDB text for reading ``expr`` as a finite double, else NULL."""
    value = f"TRY_CAST(regexp_extract({expr}, '{NUMBER_PATTERN}', 1) AS DOUBLE)"
    return (f"(CASE WHEN regexp_matches({expr}, '{NUMBER_PATTERN}') AND isfinite({value}) "
            f"THEN {value} END)")


def _piece_sql(expr: str, index: int) -> str:
    return number_sql(f"string_split({expr}, '-')[{index + 1}]")


def _clean_select_sql() -> str:
    parts = ["game_id AS GAME_ID", "team AS TEAM",
             "regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS NAME", "player_id AS ID",
             f"{number_sql('min')} AS MIN"]
    for raw, (made, attempted) in SPLIT_STATS.items():
        parts += [f"{_piece_sql(raw, 0)} AS {made}", f"{_piece_sql(raw, 1)} AS {attempted}"]
    parts += [f'{number_sql(raw)} AS "{typed}"' for raw, typed in PLAIN_STATS.items()]
    parts.append("loaded_at")
    return ",\n    ".join(parts)


# Reference SQL (DuckDB dialect): cleaned rows as a CTE over current_box.
CLEAN_BOX_CTE = f"""
clean_box AS (
  SELECT
    {_clean_select_sql()}
  FROM current_box
  WHERE coalesce({number_sql('min')} > {MIN_MINUTES}, false)
)"""


def _validation_sql() -> str:
    arms = []
    for raw in ["fg", "fg3", "ft"] + list(PLAIN_STATS):
        if raw in SPLIT_STATS:
            ok = (f"coalesce(len(string_split({raw}, '-')) = 2 AND {_piece_sql(raw, 0)} IS NOT NULL "
                  f"AND {_piece_sql(raw, 1)} IS NOT NULL, false)")
        else:
            ok = f"coalesce({number_sql(raw)} IS NOT NULL, false)"
        arms.append(f"SELECT game_id, team, player_id, name, '{raw}' AS column_name, "
                    f"{raw} AS value FROM played WHERE NOT ({ok})")
    return "\nUNION ALL\n".join(arms)


BOX_SCORE_VALIDATION_CTE_BODY = f"""
played AS (
  SELECT * FROM current_box WHERE coalesce({number_sql('min')} > {MIN_MINUTES}, false)
)"""


def _compose_sql() -> tuple[str, str]:
    from boxline.operators.ingest import CURRENT_BOX_CTE
    clean = "WITH " + CURRENT_BOX_CTE + "," + CLEAN_BOX_CTE + "\nSELECT * FROM clean_box"
    validation = ("WITH " + CURRENT_BOX_CTE + "," + BOX_SCORE_VALIDATION_CTE_BODY + "\n"
                  + _validation_sql())
    return clean, validation


# Reference SQL (DuckDB dialect) for clean_box_scores and box_score_validation.
CLEAN_BOX_SCORES_SQL, BOX_SCORE_VALIDATION_SQL = _compose_sql()
