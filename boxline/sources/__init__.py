"""Readers for the raw inputs, with explicit schemas."""

from boxline.sources.inputs import read_input
from boxline.sources.tables import (
    BOX_SCORES_SCHEMA, GAMES_SCHEMA, PLAYER_STAT_SCHEMA, SCHEMAS, SEASONS_SCHEMA, TEAMS_SCHEMA,
)
