"""Raw inputs of one data folder and their current-state views.

With ``pinned=True`` each raw table is resolved to its list of files once,
and every later read uses that list: all results computed from one
``Inputs`` then come from the same snapshot, even if new files land in the
folder while the job runs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxline.operators import cleaning, game_features as gf, ingest
from boxline.sources import SCHEMAS, read_input


class Inputs:
    """Lazily read raw tables and their current-state views for one folder."""

    def __init__(self, spark: SparkSession, data_dir: str, pinned: bool = False):
        self.spark, self.data_dir, self.pinned = spark, data_dir, pinned
        self._files: dict[str, list[str]] = {}

    def files(self, name: str) -> list[str]:
        if name not in self._files:
            self._files[name] = sorted(read_input(self.spark, self.data_dir, name).inputFiles())
        return self._files[name]

    def raw(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name, self.files(name) if self.pinned else None)

    def snapshot_id(self) -> str:
        """A digest of every input file's path, size and modification time."""
        digest = hashlib.sha1()
        for name in sorted(SCHEMAS):
            file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
            files = self.raw(name).select(file.alias("file")).distinct()
            digest.update(f"{name} {files.agg(F.count('*'), F.sum(F.col('file').cast('decimal(38,0)'))).first()}".encode())
        return digest.hexdigest()[:16]

    def current_box(self) -> DataFrame:
        return ingest.current_box_scores(self.raw("box_scores"))

    def latest_box(self) -> DataFrame:
        """Lines of the latest deliveries, repeats included, sorted so that grouping them by player needs no second sort."""
        by_player = self.raw("box_scores").repartition(*ingest.DELIVERY_KEY).sortWithinPartitions(*ingest.DELIVERY_KEY, "player_id")
        return ingest.latest_deliveries(by_player)

    def current_games(self) -> DataFrame:
        return ingest.current_games(self.raw("games"))

    def clean(self) -> DataFrame:
        return cleaning.clean_box_scores(self.current_box())

    def team_game_rows(self) -> DataFrame:
        return gf.team_game_rows(gf.team_game_totals(self.clean()), self.current_games())

    def game_stats(self) -> DataFrame:
        return gf.game_stats(self.team_game_rows())

    def shared_game_stats(self) -> DataFrame:
        """The feature table, written once to the shared checkpoint folder.

        For queries that read it in several differently pruned branches (a
        model fit and its scoring, selections joined to win rates): Spark
        reuses an exchange only between identical plans, so each branch
        would otherwise rebuild the table from the raw text.
        """
        return self.game_stats().checkpoint()
