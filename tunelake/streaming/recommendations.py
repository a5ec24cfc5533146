"""Song recommendations updated incrementally from the play stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tunelake.execution import (
    cached,
    map_concurrently,
    materialize,
    release_materialized,
)
from tunelake.operators.combine import join_aggregate, anti_join
from tunelake.plans.learning.recommender import (
    RECOMMENDATIONS,
    TASTE_CLUSTERS,
    match_plays_to_catalogue,
    recommend_unheard_songs,
    assign_tastes,
    train,
)
from tunelake.schemas import LISTENS, columns
from tunelake.sinks.changes import AggregateSpec
from tunelake.sinks.tables import TableSpec, Warehouse, by_hash
from tunelake.streaming.job import ForeachBatchJob

SONG_NAMES = TableSpec(
    "serving", "song_names", columns("artist_name string, title string, song_id string")
)
# Each version contains only new user-song pairs, so versions can be unioned without deduplication.
LISTENING_HISTORY = AggregateSpec(
    "serving",
    "heard",
    columns("user_id bigint, song_id string, artist_name string"),
    by_hash("user_id"),
    fold=lambda df: df,
)
ARTIST_LOG_LIKELIHOODS = TableSpec(
    "serving",
    "artist_fits",
    {"artist_name": "string"} | {f"fit_{k}": "double" for k in TASTE_CLUSTERS},
)
TASTE_RANKINGS = TableSpec(
    "serving",
    "shelves",
    columns("taste int, position bigint, song_id string, score double"),
)


def prepare_serving(
    warehouse: Warehouse, listen_events: DataFrame, dim_songs: DataFrame
) -> None:
    """Train on the history, then save the model and initial recommendations. Run only while the live job is stopped."""
    warehouse.table(LISTENING_HISTORY).replace(
        match_plays_to_catalogue(listen_events, dim_songs).drop("ts").distinct()
    )
    history = warehouse.table(LISTENING_HISTORY).read()
    model = train(history)
    df_by_spec = {
        SONG_NAMES: dim_songs,
        ARTIST_LOG_LIKELIHOODS: model.artists,
        TASTE_RANKINGS: model.shelves,
        RECOMMENDATIONS: recommend_unheard_songs(
            model.shelves, model.listeners, history
        ),
    }
    map_concurrently(
        warehouse.spark,
        lambda spec: warehouse.table(spec).replace(df_by_spec[spec]),
        df_by_spec,
    )


class LiveRecommendations(ForeachBatchJob):
    """Refresh recommendations for every user who plays a catalogue song, including new users.

    Each play is added to the user's history, which excludes the song from their recommendations and may
    change their taste cluster. The clusters and song rankings trained by :func:`prepare_serving` stay fixed.
    """

    name = "recommendations"
    topics = (LISTENS,)

    def transform(self, listen_events: DataFrame) -> DataFrame:
        songs = self.warehouse.table(SONG_NAMES).required().read()
        return match_plays_to_catalogue(listen_events, songs).select(
            *LISTENING_HISTORY.columns
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update recommendations and history for the batch's users with one history scan and append-only writes."""
        get_table = self.warehouse.table
        history_table = self.warehouse.table(LISTENING_HISTORY)
        delivery_id = self.delivery(batch_id)
        with cached(batch_df.distinct()) as plays, cached(
            plays.select("user_id").distinct()
        ) as users:
            stored_history = history_table.read(
                history_table.partitions_of(users), before=delivery_id
            )
            user_history = materialize(
                join_aggregate(stored_history, users, ["user_id"], "semi")
            )
            new_plays = anti_join(plays, user_history, plays.columns)
            with cached(user_history.unionByName(new_plays)) as history:
                recommendations = recommend_unheard_songs(
                    get_table(TASTE_RANKINGS).read(),
                    assign_tastes(history, get_table(ARTIST_LOG_LIKELIHOODS).read()),
                    history,
                )
                get_table(RECOMMENDATIONS).replace_keys(
                    users, recommendations, delivery_id
                )
            history_table.merge(new_plays, delivery_id)
            release_materialized(user_history)

    def result(self) -> DataFrame:
        return self.warehouse.table(RECOMMENDATIONS).read()
