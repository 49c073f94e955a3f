"""Graph and learning jobs on the play data, all distributed through Spark.

* ``transition_rank``: PageRank over song-to-next-song transitions, iterated as joins
  and grouped sums over an edge table, with lineage cut by checkpoints.
* ``upgrade_features`` / ``upgrade_propensity``: per-listener behaviour while on the free
  level, and a logistic regression (Spark ML) of who upgrades.
* ``recommend_unplayed``: implicit-feedback ALS (Spark ML) recommendations that leave
  out songs the listener has already played.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.events import is_play, non_empty_user
from starmart.functions.time import utc_date
from starmart.operators.match import lookup_song_ids
from starmart.operators.ordered import dense_ids, previous_values

log = logging.getLogger(__name__)

DAMPING = 0.85


# ---------------------------------------------------------------------------------------
# Song transitions and PageRank.


def matched(plays: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays with the ids of their exactly matching songs (or nulls)."""
    return lookup_song_ids(plays, songs, artists)


def transition_edges(plays_with_ids: DataFrame) -> DataFrame:
    """Weighted edges a -> b: how often, within a session and in (ts, itemInSession)
    order, an identified play of song a is directly followed by one of a different song b.
    Consecutive pairs come from the chunked previous-row operator, so a very long session
    is not sorted in one task."""
    # Read twice below (rows and chunk summaries): materialised once in the shared
    # checkpoint folder rather than recomputing the de-duplication and lookup.
    identified = (
        plays_with_ids.filter(F.col("song_id").isNotNull())
        .select("sessionId", "ts", "itemInSession", "song_id")
        .checkpoint()
    )
    with_prev = previous_values(
        identified,
        group=["sessionId"],
        order=["ts", "itemInSession", "song_id"],
        values=["song_id"],
    )
    return (
        with_prev.filter(F.col("prev_song_id").isNotNull() & (F.col("prev_song_id") != F.col("song_id")))
        .groupBy(F.col("prev_song_id").alias("src"), F.col("song_id").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float = 1e-10,
    max_iter: int = 500,
    check_every: int = 10,
    extrapolate_every: int = 10,
    spread_size: int = 100_000,
) -> DataFrame:
    """PageRank of the nodes on weighted edges ``(src, dst, w)``:

        rank(v) = (1 - d) / N + d * (sum over u -> v of rank(u) w(u,v) / W(u)
                                     + sum over dangling u of rank(u) / N)

    Each step is one join of a fixed transition table with the ranks and one grouped
    sum, so a step reads the ranks once and many steps can be planned together.  The
    mass of dangling nodes flows through virtual nodes -- one collector, then spreaders
    that each cover at most ``spread_size`` nodes -- which hand it evenly to all N nodes
    two steps later; at the fixed point this is exactly the formula above.
    A self-edge per node carries its previous rank along, for the convergence test.
    Every ``check_every`` steps the ranks are checkpointed (cutting the lineage) and the
    L1 change of the last step is compared with ``tol``; every ``extrapolate_every`` steps
    the ranks jump ahead by Aitken's delta-squared extrapolation (Kamvar et al., 2003),
    which at damping 0.85 cuts the number of steps by more than half.
    """
    spark = edges.sparkSession
    edges = edges.checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    nodes = (
        edges.select(F.col("src").alias("node"))
        .union(edges.select(F.col("dst").alias("node")))
        .distinct()
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "song_id string, rank double")

    def key(name: str, virtual: bool | str) -> list:
        flag = F.lit(virtual) if isinstance(virtual, bool) else F.col(virtual)
        return [F.col(name).alias(f"{name}"), flag.alias(f"{name}_virtual")]

    real = edges.join(out_weight, "src").select(
        *key("src", False), *key("dst", False), (F.col("w") / F.col("out_w")).alias("p"), F.lit(True).alias("flow")
    )
    def edge(src, src_virtual: bool, dst, dst_virtual: bool, p: Column) -> list[Column]:
        """Columns of a flow edge; ``src`` and ``dst`` are columns or fixed node names."""
        src = F.lit(src) if isinstance(src, str) else src
        dst = F.lit(dst) if isinstance(dst, str) else dst
        return [
            src.alias("src"), F.lit(src_virtual).alias("src_virtual"),
            dst.alias("dst"), F.lit(dst_virtual).alias("dst_virtual"),
            p.cast("double").alias("p"), F.lit(True).alias("flow"),
        ]

    # Dangling mass: every dangling node -> one collector "d" -> S spreaders "e<t>" ->
    # the nodes of their hash group.  No key carries more than about ``spread_size``
    # edges, so no task holds an edge per node.
    groups = max(1, -(-n // spread_size))
    group_of = F.concat(F.lit("e"), F.pmod(F.xxhash64("node"), F.lit(groups)).cast("string"))
    grouped = nodes.withColumn("g", group_of)
    group_sizes = grouped.groupBy("g").agg(F.count(F.lit(1)).alias("size"))
    dangling = nodes.join(out_weight.select(F.col("src").alias("node")), "node", "left_anti").select(
        *edge(F.col("node"), False, "d", True, F.lit(1.0))
    )
    collect = group_sizes.select(*edge("d", True, F.col("g"), True, F.col("size") / F.lit(n)))
    spread = grouped.join(group_sizes, "g").select(
        *edge(F.col("g"), True, F.col("node"), False, F.lit(1.0) / F.col("size"))
    )
    virtual_nodes = group_sizes.select(F.col("g").alias("node")).union(
        spark.range(1).select(F.lit("d").alias("node"))
    )
    all_nodes = nodes.select("node", F.lit(False).alias("virtual")).union(
        virtual_nodes.select("node", F.lit(True).alias("virtual"))
    )
    selfs = all_nodes.select(
        F.col("node").alias("src"), F.col("virtual").alias("src_virtual"),
        F.col("node").alias("dst"), F.col("virtual").alias("dst_virtual"), F.lit(1.0).alias("p"), F.lit(False).alias("flow"),
    )
    transitions = (
        real.unionByName(dangling).unionByName(collect).unionByName(spread).unionByName(selfs)
        .repartition("src", "src_virtual")
        .checkpoint()
    )
    ranks = all_nodes.select(
        "node", "virtual", F.when(F.col("virtual"), F.lit(0.0)).otherwise(F.lit(1.0 / n)).alias("rank")
    )

    def step(r: DataFrame) -> DataFrame:
        moved = transitions.join(
            r.select(F.col("node").alias("src"), F.col("virtual").alias("src_virtual"), "rank", F.col("old").alias("prev")),
            ["src", "src_virtual"],
        )
        summed = moved.groupBy(F.col("dst").alias("node"), F.col("dst_virtual").alias("virtual")).agg(
            F.sum(F.when(F.col("flow"), F.col("rank") * F.col("p"))).alias("c"),
            F.sum(F.when(~F.col("flow"), F.col("rank"))).alias("old"),
            F.sum(F.when(~F.col("flow"), F.col("prev"))).alias("old2"),
        )
        c = F.coalesce("c", F.lit(0.0))
        return summed.select(
            "node",
            "virtual",
            "old",
            "old2",
            F.when(F.col("virtual"), c)
            .otherwise(F.lit((1 - damping) / n) + F.lit(damping) * c)
            .alias("rank"),
        )

    def extrapolate(r: DataFrame) -> DataFrame:
        """Aitken's delta-squared step on each rank that has been shrinking its changes
        geometrically (ratio of the last two changes in (0, 0.95)); others are kept.  Plain
        steps follow, so the fixed point and the convergence test are unchanged."""
        d1 = F.col("rank") - F.col("old")
        d2 = F.col("old") - F.col("old2")
        q = d1 / d2
        jump = F.col("rank") + d1 * q / (F.lit(1.0) - q)
        usable = (~F.col("virtual")) & (d2 != 0) & (q > 0) & (q < 0.95) & (jump > 0)
        return r.withColumn("rank", F.when(usable, jump).otherwise(F.col("rank")))

    ranks = ranks.withColumn("old", F.lit(None).cast("double"))
    for i in range(1, max_iter + 1):
        ranks = step(ranks.select("node", "virtual", "rank", "old"))
        if i % check_every == 0 or i == max_iter:
            ranks = ranks.checkpoint()
            delta = ranks.filter(~F.col("virtual")).agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
            if delta < tol:
                log.info("pagerank converged after %d steps (L1 change %.3g)", i, delta)
                break
            if extrapolate_every and i % extrapolate_every == 0:
                ranks = extrapolate(ranks)
    else:
        raise RuntimeError(f"pagerank did not converge within {max_iter} steps")
    return ranks.filter(~F.col("virtual")).select(F.col("node").alias("song_id"), "rank")


# ---------------------------------------------------------------------------------------
# Upgrade propensity.

_PAGE_FEATURES = {
    "thumbs_up": "Thumbs Up",
    "thumbs_down": "Thumbs Down",
    "playlist_adds": "Add to Playlist",
    "friend_adds": "Add Friend",
    "adverts": "Roll Advert",
    "errors": "Error",
    "help_views": "Help",
    "upgrade_views": "Upgrade",
}
FEATURES = ["plays", "sessions", "songs", "active_days", "plays_per_session"] + list(_PAGE_FEATURES)


def upgrade_features(events: DataFrame, now: bool = False) -> DataFrame:
    """Per listener: behaviour while on the free level before their first upgrade, the
    label ``upgraded`` (a 'Submit Upgrade' or a free-to-paid change was seen) and
    ``currently_free`` (the last event's level is 'free').

    With ``now`` it is the behaviour since they last were on the paid level, which everyone
    has who is free now, also after an earlier upgrade."""
    ev = events.filter(non_empty_user("userId")).select(
        "userId", "ts", "sessionId", "itemInSession", "page", "level", "song", "artist"
    )
    upgrades = ev.filter(
        (F.col("page") == "Submit Upgrade") | (F.col("level") == "paid")
    ).groupBy("userId").agg(
        F.min("ts").alias("first_upgrade"), F.max(F.when(F.col("level") == "paid", F.col("ts"))).alias("last_paid")
    )
    last = ev.groupBy("userId").agg(
        F.max(F.struct("ts", "sessionId", "itemInSession", "level")).getField("level").alias("last_level")
    )
    own_time = (
        F.col("last_paid").isNull() | (F.col("ts") >= F.col("last_paid"))
        if now else F.col("first_upgrade").isNull() | (F.col("ts") < F.col("first_upgrade"))
    )
    free = ev.join(upgrades, "userId", "left").filter((F.col("level") == "free") & own_time)
    play = is_play()
    aggs = [
        F.count_if(play).alias("plays"),
        F.count_distinct("sessionId").alias("sessions"),
        F.count_distinct(F.when(play, F.struct("song", "artist"))).alias("songs"),
        F.count_distinct(utc_date("ts")).alias("active_days"),
    ] + [F.count_if(F.col("page") == page).alias(name) for name, page in _PAGE_FEATURES.items()]
    feats = free.groupBy("userId").agg(*aggs).withColumn(
        "plays_per_session", F.col("plays") / F.greatest(F.col("sessions"), F.lit(1))
    )
    return (
        feats.join(upgrades, "userId", "left")
        .join(last, "userId", "left")
        .select(
            F.col("userId").alias("user_id"),
            *[F.col(c).cast("double").alias(c) for c in FEATURES],
            F.col("first_upgrade").isNotNull().cast("double").alias("upgraded"),
            (F.col("last_level") == "free").alias("currently_free"),
        )
    )


@dataclass
class UpgradeModel:
    """A fitted upgrade model and its area under the ROC curve on held-out listeners
    (None when the held-out listeners hold only one class)."""

    assembler: VectorAssembler
    scaler: StandardScalerModel
    model: LogisticRegressionModel
    held_out_auc: float | None

    def score(self, feats: DataFrame) -> DataFrame:
        return self.model.transform(self.scaler.transform(self.assembler.transform(feats)))


def _held_out(key: str, fraction: float):
    """A repeatable split: rows whose key hashes into the first ``fraction`` of 100."""
    return (F.abs(F.xxhash64(key)) % 100) < int(fraction * 100)


def fit_upgrade_model(feats: DataFrame, holdout_fraction: float = 0.2) -> UpgradeModel:
    """Logistic regression (Spark ML) of ``upgraded`` on standardised free-level
    behaviour, fitted on all but a hash-chosen share of listeners and evaluated on them."""
    held_out = _held_out("user_id", holdout_fraction)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    train = assembler.transform(feats.filter(~held_out))
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(train)
    lr = LogisticRegression(featuresCol="features", labelCol="upgraded", regParam=0.1, maxIter=50)
    model = lr.fit(scaler.transform(train))
    fitted = UpgradeModel(assembler, scaler, model, None)
    test = fitted.score(feats.filter(held_out))
    if test.select("upgraded").distinct().count() == 2:
        fitted.held_out_auc = BinaryClassificationEvaluator(labelCol="upgraded").evaluate(test)
        log.info("upgrade propensity: held-out area under ROC %.3f", fitted.held_out_auc)
    return fitted


def upgrade_propensity(events: DataFrame, holdout_fraction: float = 0.2) -> DataFrame:
    """Score every listener who is free now by what they did since they last were paid."""
    fitted = fit_upgrade_model(upgrade_features(events).cache(), holdout_fraction)
    return fitted.score(upgrade_features(events, now=True).filter("currently_free")).select(
        "user_id",
        *FEATURES,
        vector_to_array("probability")[1].alias("upgrade_probability"),
    )


# ---------------------------------------------------------------------------------------
# Recommendations.

# Users and items whose scores one task computes, and users it holds all scores of at a time.
USER_BLOCK, ITEM_BLOCK, USERS_AT_ONCE = 16_384, 262_144, 64


def play_counts(plays_with_ids: DataFrame) -> DataFrame:
    """Implicit feedback: identified plays per (listener, song), with dense integer ids
    for ALS."""
    counts = (
        plays_with_ids.filter(F.col("song_id").isNotNull() & non_empty_user("userId"))
        .groupBy("userId", "song_id")
        .agg(F.count(F.lit(1)).cast("float").alias("plays"))
    )
    users = dense_ids(counts, "userId", "u")
    songs = dense_ids(counts, "song_id", "i")
    return counts.join(users, "userId").join(songs, "song_id")


def _fit_als(data: DataFrame, rank: int, seed: int) -> ALSModel:
    als = ALS(
        userCol="u", itemCol="i", ratingCol="plays", implicitPrefs=True, rank=rank,
        maxIter=10, regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop",
    )
    return als.fit(data)


def best_unplayed(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that finds the ``k`` best ``(u, i, score)`` of each user of a block among a block of
    items, without those in the user's list ``known``.  The k-th largest of the maxima of short runs of
    items is a bound that the k best reach, so only the few scores above it are sorted."""

    def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
        return np.asarray(vectors.combine_chunks().flatten(), dtype=np.float32).reshape(len(vectors), -1)

    def best_in_block(users: pa.Table, items: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int32), np.empty(0, np.int32), np.empty(0, np.float32))]
        if users.num_rows and items.num_rows:
            items = items.sort_by("i")
            ids, factors = items["i"].to_numpy(), matrix(items["features"])
            run = max(1, min(256, len(ids) // (8 * k)))
            runs = -(-len(ids) // run)
            vectors = np.zeros((factors.shape[1], runs * run), np.float32)
            vectors[:, : len(ids)] = factors.T
            for start in range(0, users.num_rows, USERS_AT_ONCE):
                some = users.slice(start, USERS_AT_ONCE)
                scores = matrix(some["features"]) @ vectors
                known = some["known"].combine_chunks()
                row, item = pc.list_parent_indices(known).to_numpy(), known.flatten().to_numpy()
                place = np.searchsorted(ids, item)
                here = ids[np.minimum(place, len(ids) - 1)] == item
                scores[row[here], place[here]] = -np.inf
                scores[:, len(ids) :] = -np.inf
                in_runs = scores.reshape(len(scores), runs, run)
                maxima = in_runs.max(axis=2)
                bound = np.full(len(scores), np.finfo(np.float32).min, np.float32)
                if runs >= k:
                    bound = np.maximum(bound, np.partition(maxima, runs - k, axis=1)[:, runs - k])
                user, near = np.nonzero(maxima >= bound[:, None])
                some_runs = in_runs[user, near]
                which, place = np.nonzero(some_runs >= bound[user, None])
                row, place, score = user[which], near[which] * run + place, some_runs[which, place]
                order = np.lexsort((place, -score, row))
                row, place, score = row[order], place[order], score[order]
                best = np.arange(len(row)) - np.searchsorted(row, row) < k
                found.append((some["u"].to_numpy()[row[best]], ids[place[best]], score[best]))
        return pa.table(dict(zip(("u", "i", "score"), map(np.concatenate, zip(*found)))))

    return best_in_block


def top_unplayed(model: ALSModel, played: DataFrame, users: DataFrame, k: int, n_items: int) -> DataFrame:
    """Top ``k`` items ``(u, i, score, rank)`` per user among items not in ``played``.

    Every user is scored once against every item, in blocks of bounded size, each pair of blocks by a
    task of its own.  Played items are left out before the best are chosen, so no unplayed
    candidate is ever cut off."""
    user_blocks = users.agg(F.max("u")).first()[0] or 0
    user_blocks, item_blocks = user_blocks // USER_BLOCK + 1, n_items // ITEM_BLOCK + 1

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    known = played.groupBy("u").agg(F.collect_set("i").alias("known"))
    left = (
        model.userFactors.withColumnRenamed("id", "u").join(users, "u", "left_semi").join(known, "u", "left")
        .select("u", "features", F.coalesce("known", F.array().cast("array<int>")).alias("known"),
                F.pmod("u", F.lit(user_blocks)).alias("ub"), every(item_blocks).alias("ib"))
    )
    right = model.itemFactors.select(
        F.col("id").alias("i"), "features", every(user_blocks).alias("ub"), F.pmod("id", F.lit(item_blocks)).alias("ib")
    )
    recs = left.groupBy("ub", "ib").cogroup(right.groupBy("ub", "ib")).applyInArrow(
        best_unplayed(k), "u int, i int, score float"
    )
    order = Window.partitionBy("u").orderBy(F.desc("score"), F.asc("i"))
    return recs.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def recommend_unplayed(plays_with_ids: DataFrame, k: int = 10, rank: int = 16, seed: int = 7) -> DataFrame:
    """Top ``k`` songs per listener by implicit ALS score among songs they never played."""
    data = play_counts(plays_with_ids).checkpoint()
    n_items = data.select("i").distinct().count()
    model = _fit_als(data, rank, seed)
    top = top_unplayed(model, data.select("u", "i"), data.select("u").distinct(), k, n_items)
    ids = data.select("u", "userId").distinct()
    song_ids = data.select("i", "song_id").distinct()
    return top.join(ids, "u").join(song_ids, "i").select(
        F.col("userId").alias("user_id"), "song_id", F.col("rank").cast("int").alias("rank"), "score"
    )


def held_out_recall(
    plays_with_ids: DataFrame, k: int = 10, holdout_fraction: float = 0.2, rank: int = 16, seed: int = 7
) -> tuple[float, float]:
    """Recall at ``k`` on held-out (listener, song) pairs, and what random picks of
    unplayed songs would reach on average (``k`` / number of songs).

    A hash-chosen share of the pairs is hidden, ALS is fitted on the rest, and each
    listener's top ``k`` among songs not played in training is compared with the hidden
    pairs."""
    data = play_counts(plays_with_ids).withColumn(
        "_test", _held_out_pair(holdout_fraction)
    ).checkpoint()
    train, test = data.filter(~F.col("_test")), data.filter(F.col("_test")).select("u", "i")
    n_items = data.select("i").distinct().count()
    model = _fit_als(train, rank, seed)
    top = top_unplayed(model, train.select("u", "i"), test.select("u").distinct(), k, n_items)
    stats = test.join(top.select("u", "i", F.lit(1).alias("hit")), ["u", "i"], "left").agg(
        F.count(F.lit(1)).alias("pairs"), F.count("hit").alias("hits")
    ).first()
    recall = stats["hits"] / stats["pairs"] if stats["pairs"] else 0.0
    return recall, k / n_items


def _held_out_pair(fraction: float):
    return (F.abs(F.xxhash64("userId", "song_id")) % 100) < int(fraction * 100)
