"""Nearest vectors by vantage-point trees.

A tree over a sample deals all vectors out to shards of near ones, and each shard
is searched by a tree of its own.  A node splits its vectors by their distance to
one of them, the vantage point.  By the triangle inequality, how far a query lies
on the other side bounds its distance to everything there: a branch is left out
if that gap, times a factor, exceeds the distance of the neighbours found so
far.  With factor 1 nothing is missed; larger ones visit fewer branches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payhist.llm.tables import narrow, written
from payhist.session import ship_package

NEIGHBOURS = 5
#: Vectors that the shards are learned from, vectors of a shard, and of a leaf of its tree.
SAMPLE, SHARD, LEAF = 20_000, 8_000, 256
#: Queries that search a shard in one task.
QUERIES = 4_000
#: Share of neighbours in the sample that a fitted factor may miss, and the sample's vectors that it is fitted on.
MISSED, FITTED = 0.01, 500
#: Vectors kept beyond those asked for, since rounding can swap equally near ones before the last comparison.
SPARE = 10
#: Rounding error of a distance.
ERROR = 1e-7


def scaled(values: list) -> np.ndarray:
    """The vectors in double precision, each divided by a power of two that keeps its products in range."""
    rows = np.array([np.asarray(v, dtype=np.float64) for v in values])
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distance(cosine: np.ndarray) -> np.ndarray:
    """Distance of two unit vectors with this cosine; unlike the cosine it obeys the triangle inequality."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass
class VantageTree:
    """Nodes are ``(vantage point, radius, inside, outside)``; negative children are leaves, counted from -1 down."""

    nodes: list[tuple[np.ndarray, float, int, int]] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)
    root: int = 0

    def reached(self, queries: np.ndarray, bound: np.ndarray, factor: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The leaves that can hold vectors within ``bound`` of some queries, these queries, and their gaps to the leaf.

        The caller may lower ``bound`` meanwhile.
        """
        stack = [(self.root, np.arange(len(queries)), np.zeros(len(queries)))]
        while stack:
            node, rows, gaps = stack.pop()
            near = factor * gaps <= bound[rows] + ERROR
            rows, gaps = rows[near], gaps[near]
            if not len(rows):
                continue
            if node < 0:
                yield -1 - node, rows, gaps
                continue
            point, radius, inside, outside = self.nodes[node]
            beyond = distance(queries[rows] @ point) - radius
            stack.append((outside, rows, np.maximum(gaps, -beyond)))
            stack.append((inside, rows, np.maximum(gaps, beyond)))


def build_tree(points: np.ndarray, leaf: int) -> VantageTree:
    """A tree over unit vectors with at most ``leaf`` in each leaf, unless they cannot be told apart."""
    tree, rng = VantageTree(), np.random.default_rng(3)

    def add(members: np.ndarray) -> int:
        if len(members) > leaf:
            # Of some candidates, the point whose distances vary most splits best.
            candidates = points[rng.choice(members, 5)]
            seen = distance(points[rng.choice(members, 200)] @ candidates.T)
            point = candidates[seen.std(axis=0).argmax()]
            away = distance(points[members] @ point)
            radius = float(np.median(away))
            inside = away <= radius
            if not inside.all():
                number = len(tree.nodes)
                tree.nodes.append(())
                tree.nodes[number] = (point, radius, add(members[inside]), add(members[~inside]))
                return number
        tree.leaves.append(members)
        return -len(tree.leaves)

    tree.root = add(np.arange(len(points)))
    return tree


def bounds_from_own_leaf(tree: VantageTree, points: np.ndarray, queries: np.ndarray, keep: int) -> np.ndarray:
    """For each query a distance within which ``keep`` of the points lie, seen from its own leaf."""
    bound = np.full(len(queries), np.inf)
    for leaf, rows, _ in tree.reached(queries, np.zeros(len(queries)), 1.0):
        members = tree.leaves[leaf]
        if len(members) >= keep:
            far = np.partition(queries[rows] @ points[members].T, -keep, axis=1)[:, -keep]
            bound[rows] = np.minimum(bound[rows], distance(far))
    return bound


def fit_factor(tree: VantageTree, points: np.ndarray, keep: int) -> float:
    """The largest factor with which the tree finds nearly all neighbours of its own points."""
    queries = points[:FITTED]
    near = queries @ points.T
    if len(points) <= keep or not tree.nodes:
        return 1.0
    bound = distance(np.partition(near, -keep, axis=1)[:, -keep])
    needed = []
    for leaf, rows, gaps in tree.reached(queries, np.full(len(queries), np.inf), 1.0):
        found = distance(near[np.ix_(rows, tree.leaves[leaf])]) <= bound[rows][:, None]
        needed.append(np.repeat((bound[rows] + ERROR) / np.maximum(gaps, ERROR), found.sum(axis=1)))
    return max(1.0, float(np.quantile(np.concatenate(needed), MISSED)))


def search(points: np.ndarray, queries: np.ndarray, bound: np.ndarray, keep: int, factor: float) -> np.ndarray:
    """Positions of the nearest points of each query, nearest first, -1 where there are no more within ``bound``."""
    tree = build_tree(points, LEAF)
    bound = np.minimum(bound, bounds_from_own_leaf(tree, points, queries, keep))
    width = keep + SPARE
    cosine, best = np.full((len(queries), width), -np.inf), np.full((len(queries), width), -1)
    for leaf, rows, _ in tree.reached(queries, bound, factor):
        members = tree.leaves[leaf]
        both = np.hstack([cosine[rows], queries[rows] @ points[members].T])
        who = np.hstack([best[rows], np.broadcast_to(members, (len(rows), len(members)))])
        top = np.argsort(-both, axis=1, kind="stable")[:, :width]
        cosine[rows], best[rows] = np.take_along_axis(both, top, 1), np.take_along_axis(who, top, 1)
        last = cosine[rows, keep - 1]
        bound[rows] = np.minimum(bound[rows], np.where(np.isfinite(last), distance(np.maximum(last, -1)), np.inf))
    return best


def _search_shard(frame: pd.DataFrame, keep: int, factor: float) -> pd.DataFrame:
    """For each query of a group its ``keep`` nearest ids there: ``node, id, score``."""
    asks = frame["asks"].to_numpy()
    empty = pd.DataFrame({"node": [], "id": [], "score": []}).astype({"node": "int64", "id": "int64"})
    if asks.all() or not asks.any():
        return empty
    rows = scaled(frame["vector"].tolist())
    norms, units = np.linalg.norm(rows, axis=1), unit(rows)
    q, m = np.flatnonzero(asks), np.flatnonzero(~asks)
    best = search(units[m], units[q], frame["bound"].to_numpy()[q], keep, factor)
    a, place = np.nonzero(best >= 0)
    a, b = q[a], m[best[a, place]]
    score = np.einsum("ij,ij->i", rows[a], rows[b]) / (norms[a] * norms[b])
    ids = frame["ids"].to_numpy()[b]
    copies = np.array([len(i) for i in ids], dtype=np.int64)
    found = pd.DataFrame({"node": np.repeat(frame["node"].to_numpy()[a], copies), "id": np.concatenate(ids) if len(ids) else [],
                          "score": np.repeat(score, copies)})
    return found.sort_values(["node", "score", "id"], ascending=[True, False, True]).groupby("node").head(keep) if len(found) else empty


def _nearest(classes: DataFrame, keep: int, factor: float | None) -> DataFrame:
    """``node, id, score`` from all shards; ``classes`` has distinct vectors of one length with their smallest ids."""
    spark = classes.sparkSession
    rows = classes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("vector").toPandas()
    sample = unit(scaled(rows["vector"].tolist()))
    # A leaf with fewer vectors of the sample than these gives no bound.
    tree = build_tree(sample, max(4 * keep, len(sample) * SHARD // classes.count()))
    factor = fit_factor(tree, sample, keep) if factor is None else factor
    shared = spark.sparkContext.broadcast((tree, sample))
    vector = classes.schema["vector"].dataType.simpleString()

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree, sample = shared.value
        for frame in frames:
            shards, bound = [[] for _ in range(len(frame))], np.full(len(frame), np.inf)
            if len(frame):
                points, asks = unit(scaled(frame["vector"].tolist())), np.flatnonzero(frame["asks"])
                home = np.zeros(len(frame), dtype=np.int64)
                for leaf, rows, _ in tree.reached(points, np.zeros(len(points)), 1.0):
                    home[rows] = leaf
                bound[asks] = bounds_from_own_leaf(tree, sample, points[asks], keep)
                for leaf, rows, _ in tree.reached(points[asks], bound[asks], factor):
                    for i in asks[rows]:
                        shards[i].append(leaf)
                frame["home"] = home
            else:
                frame["home"] = pd.Series(dtype="int64")
            yield frame.assign(shards=shards, bound=bound)

    dealt = written(classes.mapInPandas(
        deal, f"node long, ids array<long>, asks boolean, vector {vector}, home int, shards array<int>, bound double"), "shards")
    members = dealt.select(F.col("home").alias("shard"), "node", "ids", "vector", "bound", F.lit(False).alias("asks"))
    queries = dealt.where("asks").select(F.explode("shards").alias("shard"), "node", F.lit(None).cast("array<long>").alias("ids"),
                                         "vector", "bound", F.lit(True).alias("asks"))
    # Large shards are cut into parts, and the queries of each part into blocks.
    blocks = lambda asks, most: F.greatest(F.lit(1), F.ceil(F.count_if(F.col("asks") == asks) / most)).cast("int")
    sizes = narrow(written(members.select("shard", "asks").union(queries.select("shard", "asks")).groupBy("shard").agg(
        blocks(False, 2 * SHARD).alias("m"), blocks(True, QUERIES).alias("q")), "shard-sizes"))
    part = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    both = members.join(sizes, "shard").withColumn("i", part("m")).withColumn("j", each("q")).unionByName(
        queries.join(sizes, "shard").withColumn("j", part("q")).withColumn("i", each("m")))
    return both.groupBy("shard", "i", "j").applyInPandas(
        lambda frame: _search_shard(frame, keep, factor), "node long, id long, score double")


def comparable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, empty or zero, and all components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(table: DataFrame, queries: Column, k: int = NEIGHBOURS, id_col: str = "vec_id",
                    vector_col: str = "embedding", factor: float | None = None) -> DataFrame:
    """The ``k`` nearest rows of ``table`` for each of its rows where ``queries`` holds: ``query_id, rank, <id>, score``.

    ``score`` is the cosine of the originals in double precision; rank 1 has the
    largest, and the smaller id goes first among equal ones.  A row is never its
    own neighbour, but its copies are.  With ``factor`` 1 the search is exact;
    without one it is fitted to find nearly all neighbours.  Vectors without a
    direction (see :func:`comparable`) take no part, and only vectors of one length
    are compared.  Rows with fewer than ``k`` others have fewer neighbours.  Ids
    are unique, non-null whole numbers.
    """
    ship_package(table.sparkSession)
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), queries.alias("asks")).where(
        comparable(F.col("vector")))
    # Copies are compared once.  Only as many of them as can be neighbours are kept, which each task does for itself first.
    keep = k + 1
    ranked = rows.select("id", "vector").withColumn("_n", F.row_number().over(Window.partitionBy("vector").orderBy("id")))
    copies = ranked.where(F.col("_n") <= keep).groupBy("vector").agg(
        F.min("id").alias("node"), F.array_sort(F.collect_list("id")).alias("ids"))
    asking = rows.where("asks").groupBy("vector").agg(F.lit(True).alias("asks"))
    classes = written(copies.join(asking, "vector", "left").select(
        "node", "ids", F.coalesce("asks", F.lit(False)).alias("asks"), "vector"), "vector-classes")
    found = None
    for row in classes.where("asks").select(F.size("vector").alias("n")).distinct().collect():
        part = _nearest(classes.where(F.size("vector") == row["n"]), keep, factor)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = classes.select("node", F.col("node").alias("id"), F.lit(0.0).alias("score")).limit(0)
    order = Window.partitionBy("node").orderBy(F.desc("score"), "id")
    best = found.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= keep).groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("_n", "id", "score"))).alias("near"))
    lists = classes.where("asks").join(best, "node").select("vector", "near")
    return (rows.where("asks").join(lists, "vector")
            .select(F.col("id").alias("query_id"), F.posexplode(F.slice(F.filter("near", lambda n: n["id"] != F.col("id")), 1, k)))
            .select("query_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias(id_col), F.col("col.score").alias("score")))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by its id, in the whole ``embeddings`` table."""
    return nearest_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
