"""Graph and learning jobs: song transition rank, upgrade propensity, recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import learning, reports
from starmart.operators.match import PLAY_KEYS
from starmart.plans.common import inputs


def song_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    """Identified songs ranked by how listening flows into them: PageRank with damping
    0.85 over song-to-next-song transitions within sessions."""
    src = inputs(spark, root)
    plays = reports.distinct_events(src.plays, ["sessionId", "ts", "itemInSession", *PLAY_KEYS])
    looked_up = learning.matched(plays, src.songs, src.artists)
    return learning.pagerank(learning.transition_edges(looked_up))


def upgrade_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each listener on the free level now will upgrade, from a
    logistic regression on free-level behaviour of all listeners."""
    return learning.upgrade_propensity(inputs(spark, root).events)


def song_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Ten unplayed songs per listener from implicit-feedback ALS on play counts."""
    return learning.recommend_unplayed(inputs(spark, root).looked_up(), k)
