"""Approximate nearest neighbours by inner product with balanced posting lists.

Centroids come from a bounded sample and are split until no list is much longer than the others.
Every vector is stored in the list of its nearest centroid and in those almost as near, so vectors
near a border are found from both sides. A graph over the centroids, held in memory, finds the lists
of a vector or a query; a query reads the lists whose distance is within a ratio of the nearest, and
further ones until they hold as many vectors as it asks for. The ratios are widened until some queries,
compared with every vector, find nearly all of their neighbours.

Lists return only rows that reach a score which, by the sample, about twice the wanted rows of the whole
table reach. So what they return grows with the queries, not with queries times lists. A query that gets
too few rows this way searches its lists again without that score.

The largest inner product becomes the smallest distance by one more component: each vector gets
what its length lacks to the greatest length, a query gets 0 there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from runledger.llm.storage import saved, sent_if_few

#: Vectors that the centroids are learnt from, at most.
SAMPLE = 20_000
#: Aimed size of a list, and the most centroids.
LIST_ROWS, MOST_LISTS = 1000, 2048
#: Distances, as multiples of the nearest centroid's, up to which a vector is stored and a query searches.
#: The first pair is taken by which TRIED queries find the share RECALL of their neighbours; the last reads all lists.
RATIOS = ((1.01, 1.2), (1.03, 1.25), (1.03, 1.35), (1.05, 1.5), (1.05, 1.75), (1.05, 2.5), (1.0, 1e9))
RECALL, TRIED = 0.95, 100
#: Lists return the rows of a score that this many times the wanted rows reach, and so many more of the sample.
SPARE, SPARE_SAMPLED = 2, 3
#: Rows of a list and queries that one group compares.
BLOCK_ROWS, BLOCK_QUERIES = 8192, 1024
#: Pairs of a row and a query that are scored at once.
COMPARED = 1 << 17


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    d = (x**2).sum(axis=1)[:, None] - 2 * (x @ centres.T) + (centres**2).sum(axis=1)
    return np.sqrt(np.maximum(d, 0))


def _means(x: np.ndarray, k: int, rounds: int, rng: np.random.Generator) -> np.ndarray:
    centres = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        own = _distances(x, centres).argmin(axis=1)
        n = np.bincount(own, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], centres)
    return centres


def balanced_centroids(x: np.ndarray, k: int, seed: int = 0) -> np.ndarray:
    """About k centroids; a cluster of over twice the mean size is split as long as its rows differ."""
    rng = np.random.default_rng(seed)
    distinct = np.unique(x, axis=0)
    if len(distinct) <= k:
        return distinct
    centres = _means(distinct, k, 8, rng)
    own = _distances(x, centres).argmin(axis=1)
    done, todo = [], [x[own == j] for j in range(k) if (own == j).any()]
    most = 2 * len(x) / k
    while todo:
        rows = todo.pop()
        apart = np.unique(rows, axis=0)
        if len(rows) <= most or len(apart) < 2:
            done.append(rows.mean(axis=0))
            continue
        side = _distances(rows, _means(apart, 2, 5, rng)).argmin(axis=1)
        if side.all() or not side.any():
            done.append(rows.mean(axis=0))
        else:
            todo += [rows[side == 0], rows[side == 1]]
    return np.stack(done)


@dataclass
class CentroidGraph:
    """Centroids joined to their nearest ones and searched from a few entries by the best so far."""

    centres: np.ndarray
    links: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(cls, centres: np.ndarray, degree: int = 24) -> CentroidGraph:
        near = np.argsort(_distances(centres, centres), axis=1, kind="stable")[:, : degree + 1]
        entries = np.unique(np.linspace(0, len(centres) - 1, min(16, len(centres))).astype(int))
        return cls(centres, near, entries)

    def search(self, x: np.ndarray, ratio: float, width: int = 64) -> np.ndarray:
        """For each row of x, which centroids have a distance up to ``ratio`` times the row's least."""
        n, k = len(x), len(self.centres)
        distance = np.full((n, k), np.inf)
        rows = np.arange(n)
        distance[:, self.entries] = _distances(x, self.centres[self.entries])
        expanded = np.zeros((n, k), bool)
        while len(rows):
            open_ = np.where(expanded[rows], np.inf, distance[rows])
            best = open_.argmin(axis=1)
            at = open_[np.arange(len(rows)), best]
            # A row is done when its best open centroid is beyond both the ratio and its best ``width``.
            least = distance[rows].min(axis=1)
            seen = expanded[rows].sum(axis=1)
            go = np.isfinite(at) & ((at <= ratio * least) | (seen < min(width, k) // 4))
            rows, best = rows[go], best[go]
            expanded[rows, best] = True
            near = self.links[best]
            difference = self.centres[near] - x[rows][:, None, :]
            distance[rows[:, None], near] = np.sqrt((difference**2).sum(axis=2))
        return distance <= ratio * distance.min(axis=1, keepdims=True) * (1 + 1e-12)

    def widen(self, near: np.ndarray, x: np.ndarray, held: np.ndarray, need: int) -> None:
        """Add to ``near`` the next centroids of each row whose lists ``held`` fewer than ``need`` vectors."""
        for i in np.flatnonzero(near @ held < need - 1e-6):
            order = _distances(x[i : i + 1], self.centres)[0].argsort(kind="stable")
            near[i, order[: np.searchsorted(np.cumsum(held[order]), need - 1e-6) + 1]] = True


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _placed(x: np.ndarray, longest: float | None) -> np.ndarray:
    """Vectors with the component that makes them equally long; without ``longest``, queries of length 1."""
    length = np.linalg.norm(x, axis=1)
    if longest is None:
        return np.column_stack([x / length[:, None], np.zeros(len(x))])
    return np.column_stack([x / longest, np.sqrt(np.maximum(1 - (length / longest) ** 2, 0))])


def _true_neighbours(rows: DataFrame, names: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best vectors of all rows for each of a few queries: the query's number and the vector."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, found = np.zeros((len(queries), 0)), np.zeros((len(queries), 0, queries.shape[1]))
        for batch in batches:
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            for at in range(0, len(ids), 1000):
                x = _matrix(batch.column("vector").slice(at, 1000))
                near = np.where(names[:, None] == ids[None, at : at + 1000], -np.inf, queries @ x.T)
                near, old = np.hstack([score, near]), score.shape[1]
                top = np.argsort(-near, axis=1, kind="stable")[:, :k]
                new = x[np.maximum(top - old, 0)]
                if old:
                    kept = np.take_along_axis(found, np.minimum(top, old - 1)[:, :, None], axis=1)
                    new = np.where((top < old)[:, :, None], kept, new)
                score, found = np.take_along_axis(near, top, axis=1), new
        query, rank = np.nonzero(np.isfinite(score))
        vectors = pa.array(list(found[query, rank]), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(query.astype(np.int32)), pa.array(score[query, rank]), vectors], ["query", "score", "vector"])

    order = F.expr("row_number() over (partition by query order by score desc)")
    found = rows.mapInArrow(best, "query int, score double, vector array<double>").withColumn("rank", order).where(F.col("rank") <= k)
    found = found.select("query", "vector").collect()  # k rows for each of a few queries
    return np.array([r.query for r in found], int), np.array([r.vector for r in found]).reshape(len(found), -1)


def measured_ratios(rows: DataFrame, is_query: Column, graph: CentroidGraph, longest: float, k: int) -> tuple[float, float]:
    """The first of RATIOS by which a sample of the queries finds enough of its true neighbours."""
    asked = rows.where(is_query).orderBy(F.xxhash64("id"), "id").limit(TRIED).collect()
    if not asked or len(graph.centres) == 1:
        return RATIOS[0]
    names, queries = np.array([r.id for r in asked]), np.array([r.vector for r in asked])
    query, neighbours = _true_neighbours(rows, names, queries, k)
    if not len(query):
        return RATIOS[0]
    neighbours, queries = _placed(neighbours, longest), _placed(queries, None)
    for store, search in RATIOS[:-1]:
        if (graph.search(neighbours, store) & graph.search(queries, search)[query]).any(axis=1).mean() >= RECALL:
            return store, search
    return RATIOS[-1]


def _assigned(
    rows: DataFrame, graph: CentroidGraph, ratio: float, longest: float | None = None, held: np.ndarray | None = None, need: int = 0
) -> DataFrame:
    """Each row once for every ``list`` it belongs to, with the number of them in ``lists``.

    With ``longest`` vectors are lengthened; without it rows are queries, whose lists together hold at
    least ``need`` vectors.
    """
    schema = T.StructType(rows.schema.fields + [T.StructField("list", T.ArrayType(T.IntegerType()))])
    arrow = to_arrow_schema(schema)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                x = _placed(_matrix(part.column("vector")), longest)
                near = graph.search(x, ratio)
                if held is not None:
                    graph.widen(near, x, held, need)
                row, found = np.nonzero(near)
                ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(x)))).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(found.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], schema=arrow)

    return rows.mapInArrow(assign, schema).withColumn("lists", F.size("list")).withColumn("list", F.explode("list"))


def _with_least_scores(queries: DataFrame, sample: np.ndarray, share: float, k: int) -> DataFrame:
    """Queries with the score ``least`` that rows must reach; the sample holds ``share`` of all rows."""
    rank = int(np.ceil(SPARE * (k + 1) * share)) + SPARE_SAMPLED  # one may be the query itself
    if len(sample) < rank:
        return queries.withColumn("least", F.lit(float("-inf")))
    schema = T.StructType(queries.schema.fields + [T.StructField("least", T.DoubleType())])
    arrow = to_arrow_schema(schema)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                near = _matrix(part.column("vector")) @ sample.T
                least = np.partition(near, -rank, axis=1)[:, -rank]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(least)], schema=arrow)

    return queries.mapInArrow(score, schema)


def nearest_rows(
    ids: np.ndarray, x: np.ndarray, names: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int, most: int
) -> pd.DataFrame:
    """The k best rows of x for each query but itself, of those that reach the query's ``least`` score.

    ``most`` rows are sure to hold k others, if there are.
    """
    near = queries @ x.T
    limit = least.copy()
    many = np.count_nonzero(near >= limit[:, None], axis=1) > most
    limit[many] = np.partition(near[many], -most, axis=1)[:, -most]
    # Products of a matrix differ in their last digits, so rows about the limit are scored again.
    query, row = np.nonzero(near >= (limit - 1e-9 * np.maximum(1.0, np.abs(limit)))[:, None])
    other = ids[row] != names[query]
    query, row = query[other], row[other]
    score = (x[row] * queries[query]).sum(axis=1)
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    first = np.arange(len(query)) - np.searchsorted(query, query) < k
    return pd.DataFrame({"query_id": names[query[first]], "id": ids[row[first]], "score": score[first]})


def rows_from_lists(stored: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """What the lists return to their queries: at most the k best rows of each block that reach ``least``."""
    # Long lists and busy ones are compared in blocks: every block of rows with every block of queries.
    count = lambda df, name, most: df.groupBy("list").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    blocks = count(stored, "row_blocks", BLOCK_ROWS).join(count(asked, "query_blocks", BLOCK_QUERIES), "list")
    dealt = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    left = stored.join(blocks, "list").select("list", "id", "vector", dealt("row_blocks").alias("a"), every("query_blocks").alias("b"))
    right = asked.join(blocks, "list").select("list", "id", "vector", "least", every("row_blocks").alias("a"), dealt("query_blocks").alias("b"))

    def best(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "id": [], "score": []})]
        if len(rows) and len(queries):
            rows = rows.sort_values("id")
            ids, x = rows["id"].to_numpy(), np.stack(rows["vector"])
            names, q, least = queries["id"].to_numpy(), np.stack(queries["vector"]), queries["least"].to_numpy()
            most = min(k + 1, len(ids))  # one may be the query itself
            step = max(1, COMPARED // len(ids))
            found = [nearest_rows(ids, x, names[i : i + step], q[i : i + step], least[i : i + step], k, most) for i in range(0, len(q), step)]
        return pd.concat(found)

    kind = stored.schema["id"].dataType.simpleString()
    return (
        left.groupBy("list", "a", "b")
        .cogroup(right.groupBy("list", "a", "b"))
        .applyInPandas(best, f"query_id {kind}, id {kind}, score double")
    )


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = F.expr("row_number() over (partition by query_id order by score desc, id)")
    return found.groupBy("query_id", "id").agg(F.max("score").alias("score")).withColumn("rank", order).where(F.col("rank") <= k)


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Id and vector (in double precision) of the rows that can take part in a search."""
    v = F.col(vector_col).cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = table.select(F.col(id_col).alias("id"), v.alias("vector"))
    return rows.where(
        F.col("id").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0)
    )


def nearest(
    table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of largest inner product for each query row, by an index of all rows.

    ``is_query`` is a condition on the column ``id``. Returns ``query_id``, ``rank`` (from 1), the
    neighbour's id and ``score``, the inner product in double precision; ties go to the smaller id.
    A row isn't its own neighbour, but equal vectors under other ids are. Vectors that are null,
    empty, zero or hold null or non-finite components take no part, nor do those of a length other
    than the most common one. Rows that repeat an id count once,
    with the greatest of their vectors. An empty table gives no rows.
    """
    spark = table.sparkSession
    rows = usable_vectors(table, id_col, vector_col)
    # One row per length of vector.
    sizes = (
        rows.groupBy(F.size("vector").alias("size"))
        .agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("longest"))
        .orderBy(F.desc("n"), "size")
        .limit(1)
        .collect()
    )
    out = T.StructType(
        [
            T.StructField("query_id", rows.schema["id"].dataType),
            T.StructField("rank", T.IntegerType()),
            T.StructField(id_col, rows.schema["id"].dataType),
            T.StructField("score", T.DoubleType()),
        ]
    )
    if not sizes:
        return spark.createDataFrame([], out)
    n, longest = sizes[0]["n"], float(np.sqrt(sizes[0]["longest"])) * (1 + 1e-12)
    rows = rows.where(F.size("vector") == sizes[0]["size"]).groupBy("id").agg(F.max("vector").alias("vector"))

    share = min(1.0, SAMPLE / n)
    drawn = F.xxhash64("id").bitwiseAND(F.lit((1 << 53) - 1)) <= F.lit(int(share * ((1 << 53) - 1)))
    sample = np.array([r.vector for r in rows.where(drawn).orderBy("id").limit(2 * SAMPLE).select("vector").collect()] or [rows.first().vector])
    graph = CentroidGraph.build(balanced_centroids(_placed(sample, longest), max(1, min(MOST_LISTS, n // LIST_ROWS, len(sample) // 8))))

    store, search = measured_ratios(rows, is_query, graph, longest, k)

    stored = saved(_assigned(rows, graph, store, longest), "lists")
    # A vector counts in parts in each of its lists, so any lists hold at least as many vectors as they sum to.
    held = np.zeros(len(graph.centres))
    for row in stored.groupBy("list").agg(F.sum(1 / F.col("lists")).alias("held")).collect():  # one row per list
        held[row.list] = row.held
    queries = _with_least_scores(rows.where(is_query), sample, share, k)
    asked = saved(_assigned(queries, graph, search, held=held, need=k + 1), "probes")

    found = saved(_ranked(rows_from_lists(stored, asked, k), k), "found")
    served = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = saved(asked.where(F.col("least") > float("-inf")).select("id").distinct().join(served, "id", "left_anti"), "short")
    if not short.isEmpty():
        again = asked.join(sent_if_few(short), "id").withColumn("least", F.lit(float("-inf")))
        found = _ranked(found.drop("rank").unionByName(rows_from_lists(stored, again, k)), k)
    return found.select("query_id", "rank", F.col("id").alias(id_col), "score")
