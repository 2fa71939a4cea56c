"""The player profile, and team click totals, kept current as the click logs stream in.

Registrations, sessions and teams are read as tables; the three click logs as streams. The
logs are tagged and unioned into one stream and aggregated per player in Spark's state
store, so each micro-batch yields the current log rollups of the players it touched. For
those players the batch joins them to what the static tables say of each player, which is put together once, and appends
the profile rows to the stored profile under its number, so a replayed batch is skipped. Team totals are
an aggregate of every player's newest row, stored anew after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playerpulse.functions.expressions import AS_OF_YEAR
from playerpulse.operators import rollups
from playerpulse.plans.profile import PROFILE_COLUMNS, add_engagement_columns, assemble_profile
from playerpulse.plans.teams import build_team_click_totals
from playerpulse.session import cut
from playerpulse.sources.store import TableStore
from playerpulse.sources.tables import load_game_tables
from playerpulse.streaming.common import FILES_PER_BATCH, log_stream, materialise, run_to_end
from playerpulse.streaming.rollups import newest_rows, upsert

LOGS = ("buy_clicks", "game_clicks", "ad_clicks")
PROFILE_TABLE = "streaming_user_profile"
TEAMS_TABLE = "streaming_team_click_totals"


class ProfileStream:
    def __init__(self, spark: SparkSession, data_dir: str, store: TableStore, as_of_year: int = AS_OF_YEAR,
                 team_totals: bool = False):
        self.spark = spark
        self.tables = load_game_tables(spark, data_dir)
        self.store = store
        self.team_totals = team_totals
        # The rows of every registered or session player, with no log activity yet. Every micro-batch looks players up here.
        self.players = cut(self._players(as_of_year))
        self.schema = self.players.schema

    def _players(self, as_of_year: int) -> DataFrame:
        first = rollups.first_session_per_user(self.tables.user_sessions).select("user_id", "team_id", "platform_type")
        empty = {c: F.lit(None).cast(t) for c, t in (
            ("price_sum", "double"), ("buy_clicks_count", "long"), ("hit_count", "long"),
            ("game_clicks_count", "long"), ("ad_clicks_count", "long"))}
        return assemble_profile(self.tables.users, first.withColumns(empty), self.tables.teams, as_of_year)

    def initialise(self) -> None:
        """Part 0: every registered or session player with no log activity yet."""
        self.put(self.players, 0)

    def put(self, rows: DataFrame, number: int) -> None:
        upsert(self.store, PROFILE_TABLE, rows.select(*PROFILE_COLUMNS), number)
        if self.team_totals and number not in self.store.versions(TEAMS_TABLE):
            self.store.write(TEAMS_TABLE, build_team_click_totals(self.stored()), number)

    def stored(self) -> DataFrame:
        return newest_rows(self.store, PROFILE_TABLE, self.schema)

    def apply(self, measures: DataFrame, batch_id: int) -> None:
        measures = materialise(measures)
        known = self.players.drop(*rollups.ROLLUP_COLUMNS)
        rows = known.join(rollups.measures_to_rollups(measures), "user_id", "right")
        self.put(add_engagement_columns(rows), batch_id + 1)
        measures.unpersist()

    def run(self, source_folders: dict[str, str], checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        self.initialise()
        streams = [log_stream(self.spark, source_folders[log], log, files_per_batch) for log in LOGS]
        tagged = rollups.tagged_logs(*streams)
        measures = tagged.groupBy("user_id").agg(*rollups.log_measures())
        query = (
            measures.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self.apply)
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(query)


def stream_profile(spark: SparkSession, data_dir: str, source_folders: dict[str, str], store: TableStore,
                   checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Consume the click-log folders and return the stored, upserted profile."""
    stream = ProfileStream(spark, data_dir, store)
    stream.run(source_folders, checkpoint, files_per_batch)
    return stream.stored()


def stream_team_click_totals(spark: SparkSession, data_dir: str, source_folders: dict[str, str], store: TableStore,
                             checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Consume the click-log folders and return the stored team click totals."""
    ProfileStream(spark, data_dir, store, team_totals=True).run(source_folders, checkpoint, files_per_batch)
    return store.read(TEAMS_TABLE)
