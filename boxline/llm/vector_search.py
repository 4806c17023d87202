"""Nearest vectors by largest inner product, with multiprobe p-stable hashing.

Every vector is filed in a few tables.  In each, a handful of random projections (of normal, hence 2-stable,
entries) are cut into cells of equal width, and the cells together name the vector's bucket.  A query visits
more buckets than its own: each bucket gets the chance that it holds a neighbour of the similarity to be
expected, and buckets are visited from the most promising down until the chances add up to the wanted success.
Candidates of all tables are merged and ranked by their exact inner product.  A query that then has too few
neighbours, or a last one less similar than expected, visits the other buckets of one table as well, and so
meets every vector.

How many tables and projections there are is chosen on a sample, so that queries meet the fewest vectors: many
narrow buckets where vectors lie in groups, more of them the larger the table is.  Where hashing tells nothing,
as among random directions, one table is left, whose buckets together hold every vector just once; a search
then costs no more comparisons than brute force.

A largest inner product becomes a smallest distance when vectors are scaled by the largest norm and given one
more component that brings them to length one; queries get length one and a zero there.

Vectors of a bucket are compared in blocks of bounded size, so a bucket may hold any share of the table.

Defined results: vectors that are null, empty, zero or hold null or non-finite components take no part, nor do
rows without an id; shorter vectors count as filled up with zeros; equal rows count once, and a row never
appears among its own id's neighbours; queries with fewer candidates than wanted return them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxline.functions.shipping import ship_package
from boxline.llm.tables import stored

# Numbers of tables, and of projections in each, to choose from.
TABLES = 1, 2, 3
HASHES = 2, 3, 4, 5, 6
CELLS = 4
WIDTH = 1.0
SUCCESS = 0.94
# Rows that the expected similarity is estimated from, at most, and how many of them serve as queries.
SAMPLE_ROWS = 5_000
SAMPLE_QUERIES = 500
# Share of queries whose last wanted neighbour may be less similar than expected; they meet every vector.
UNSURE = 0.02
# A visited bucket costs a copy of the query, about as much as comparing it with this many vectors.
PROBE_COST = 50
CANDIDATE_BLOCK = 2_000
QUERY_BLOCK = 500
# Neighbours that a task gathers before it drops those that are no longer among their query's best.
GATHERED = 500_000


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """Standard normal distribution function, to about 1e-4, which ranking buckets needs."""
    return 1.0 / (1.0 + np.exp(-np.clip(1.5976 * x + 0.07056 * x ** 3, -500, 500)))


@dataclass
class HashTables:
    """Projections (tables, hashes, dimensions + 1) and shifts of the cells, and what queries expect."""

    projections: np.ndarray
    shifts: np.ndarray
    largest_norm: float
    similarity: float

    @classmethod
    def drawn(cls, tables: int, hashes: int, dimensions: int, largest_norm: float, similarity: float, seed: int = 0) -> HashTables:
        rng = np.random.default_rng(seed)
        return cls(rng.standard_normal((tables, hashes, dimensions + 1)), rng.uniform(-WIDTH / 2, WIDTH / 2, (tables, hashes)),
                   largest_norm, similarity)

    @property
    def size(self) -> int:
        """Buckets of one table; they are numbered table by table."""
        return CELLS ** self.projections.shape[1]

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table; the outermost cells are open."""
        scaled = vectors / self.largest_norm
        rest = np.sqrt(np.maximum(0.0, 1.0 - (scaled ** 2).sum(axis=1)))
        places = np.einsum("nd,thd->nth", np.column_stack([scaled, rest]), self.projections)
        cells = np.clip(np.floor((places - self.shifts) / WIDTH) + CELLS // 2, 0, CELLS - 1).astype(np.int64)
        return cells @ CELLS ** np.arange(cells.shape[2]) + self.size * np.arange(cells.shape[1])

    def probes(self, queries: np.ndarray) -> list[np.ndarray]:
        """The buckets each query visits, in falling order of success within a table."""
        return [own for start in range(0, len(queries), QUERY_BLOCK) for own in self._probes(queries[start:start + QUERY_BLOCK])]

    def _probes(self, queries: np.ndarray) -> list[np.ndarray]:
        units = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        places = np.einsum("nd,thd->nth", units, self.projections[:, :, :-1])
        lengths = (self.projections ** 2).sum(axis=2)
        spread = np.sqrt((1.0 - self.similarity ** 2) * np.maximum(lengths - places ** 2, 1e-9) / units.shape[1])
        edges = (np.arange(1, CELLS) - CELLS // 2) * WIDTH
        below = normal_cdf((edges + self.shifts[..., None] - self.similarity * places[..., None]) / spread[..., None])
        chances = np.diff(below, axis=-1, prepend=0.0, append=1.0)
        tables = len(self.projections)
        wanted = 1.0 - (1.0 - SUCCESS) ** (1.0 / tables)
        visited = []
        for table in range(tables):
            # The first hash varies fastest, as in the bucket numbers.
            joint = reduce(lambda done, new: (new[:, :, None] * done[:, None, :]).reshape(len(done), -1), chances[:, table].transpose(1, 0, 2))
            order = np.argsort(-joint, axis=1, kind="stable")
            reached = np.cumsum(np.take_along_axis(joint, order, axis=1), axis=1)
            counts = (reached < wanted).sum(axis=1) + 1
            visited.append([own[:n] + self.size * table for own, n in zip(order, counts)])
        return [np.concatenate(parts) for parts in zip(*visited)]

    def compared(self, vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """How many of ``vectors`` each query meets in the buckets it visits, once for each table."""
        sizes = np.bincount(self.buckets(vectors).ravel(), minlength=self.size * len(self.projections))
        return np.array([sizes[own].sum() for own in self.probes(queries)])


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, wanted: int) -> tuple[np.ndarray, ...]:
    """(query id, id, inner product) of each query's best vectors in one block; ties go to smaller ids.

    The fast product only selects; what it selects is multiplied again, component by component, so equal
    vectors get equal scores wherever they stand.
    """
    rough = queries @ vectors.T
    rough[query_ids[:, None] == ids] = -np.inf
    limit = np.partition(rough, -wanted, axis=1)[:, -wanted] if wanted < len(ids) else np.full(len(queries), -np.inf)
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max()
    of, at = np.nonzero((rough >= (limit - slack)[:, None]) & (rough > -np.inf))
    exact = np.zeros(len(of))
    for q, v in zip(queries.T, vectors.T):
        exact += q[of] * v[at]
    order = np.lexsort((ids[at], -exact, of))
    of, at, exact = of[order], at[order], exact[order]
    best = np.arange(len(of)) - np.searchsorted(of, of) < wanted
    return query_ids[of[best]], ids[at[best]], exact[best]


def best_of(found: list[tuple[np.ndarray, ...]], wanted: int) -> tuple[np.ndarray, ...]:
    """The ``wanted`` best (query id, id, score) of each query among several blocks' results, each id once."""
    query_ids, ids, scores = (np.concatenate(parts) for parts in zip(*found))
    order = np.lexsort((-scores, ids, query_ids))
    query_ids, ids, scores = query_ids[order], ids[order], scores[order]
    first = np.ones(len(ids), dtype=bool)
    first[1:] = (query_ids[1:] != query_ids[:-1]) | (ids[1:] != ids[:-1])
    query_ids, ids, scores = query_ids[first], ids[first], scores[first]
    order = np.lexsort((ids, -scores, query_ids))
    of = query_ids[order]
    best = order[np.arange(len(of)) - np.searchsorted(of, of) < wanted]
    return query_ids[best], ids[best], scores[best]


def clean_vectors(rows: DataFrame, row_id: str, vector: str, is_query: Column) -> DataFrame:
    """(id, vector, is_query) of the distinct rows that take part."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    return rows.where(F.col(row_id).isNotNull() & usable).select(
        F.col(row_id).cast("long").alias("id"), F.col(vector).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("is_query")).distinct()


def expected_similarity(vectors: np.ndarray, total: int, wanted: int, largest_norm: float) -> float:
    """Similarity that nearly all sampled queries' last wanted neighbours exceed, on vectors of length one."""
    if len(vectors) < 2:
        return 0.0
    queries = vectors[:SAMPLE_QUERIES]
    found = (queries @ vectors.T) / np.linalg.norm(queries, axis=1, keepdims=True) / largest_norm
    np.fill_diagonal(found, -np.inf)
    rank = min(max(1, round(wanted * len(vectors) / total)), len(vectors) - 1)
    return float(np.clip(np.quantile(np.partition(found, -rank, axis=1)[:, -rank], UNSURE), 0.0, 0.999))


def cheapest_tables(vectors: np.ndarray, total: int, largest_norm: float, similarity: float) -> HashTables:
    """The hash tables that make queries cheapest in a table of ``total`` vectors like the sampled ones."""
    queries = vectors[:SAMPLE_QUERIES // 5]

    def cost(tables: HashTables) -> float:
        visits = sum(map(len, tables.probes(queries)))
        return tables.compared(vectors, queries).sum() * total / len(vectors) + PROBE_COST * visits

    return min((HashTables.drawn(t, h, vectors.shape[1], largest_norm, similarity) for t in TABLES for h in HASHES), key=cost)


def length(vector: str) -> Column:
    """The Euclidean norm of a vector column."""
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def fit_tables(vectors: DataFrame, wanted: int) -> HashTables:
    """Draw hash tables for cleaned vectors; only sizes and at most ``SAMPLE_ROWS`` vectors reach the driver."""
    total, dimensions, largest = vectors.agg(F.count("*"), F.max(F.size("vector")), F.max(length("vector"))).first()
    if not total:
        return HashTables.drawn(1, 1, 1, 1.0, 0.0)
    sample = matrix(vectors.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).toPandas()["vector"], dimensions)
    return cheapest_tables(sample, total, largest, expected_similarity(sample, total, wanted, largest))


def matrix(vectors: pd.Series, dimensions: int) -> np.ndarray:
    """Vectors as the rows of a matrix, filled up with zeros."""
    found = np.zeros((len(vectors), dimensions))
    for row, vector in zip(found, vectors):
        row[:len(vector)] = vector
    return found


def nearest_vectors(rows: DataFrame, row_id: str, vector: str, is_query: Column, wanted: int) -> DataFrame:
    """(query_id, rank, id, score): for each row that ``is_query`` selects its ``wanted`` nearest other rows."""
    ship_package()
    vectors = stored(clean_vectors(rows, row_id, vector, is_query), "vectors")
    tables = fit_tables(vectors, wanted)
    dimensions = tables.projections.shape[2] - 1

    @F.pandas_udf("array<long>")
    def filed(batch: pd.Series) -> pd.Series:
        return pd.Series(list(tables.buckets(matrix(batch, dimensions))))

    @F.pandas_udf("array<long>")
    def visited(batch: pd.Series) -> pd.Series:
        return pd.Series(tables.probes(matrix(batch, dimensions)))

    @F.pandas_udf("array<long>")
    def left_over(batch: pd.Series) -> pd.Series:
        """The buckets of the first table that a query has not visited."""
        return pd.Series([np.setdiff1d(np.arange(tables.size), own) for own in tables.probes(matrix(batch, dimensions))])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for pair in range(batch.num_rows):
                (query_ids, queries), (ids, others) = (unpacked(batch.column(side)[pair].values) for side in ("queries", "members"))
                found.append(nearest_in_block(query_ids, queries, ids, others, wanted))
                size += len(found[-1][0])
                if size > GATHERED:
                    found = [best_of(found, wanted)]
                    size = len(found[0][0])
                    if size > GATHERED // 2:
                        yield as_batch(found.pop())
                        size = 0
        if found:
            yield as_batch(best_of(found, wanted))

    def as_batch(columns: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["query_id", "id", "score"])

    def unpacked(members: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
        return members.field("id").to_numpy(), matrix(pd.Series(members.field("vector").to_numpy(zero_copy_only=False)), dimensions)

    def blocks(found: DataFrame, rows_each: int, name: str) -> DataFrame:
        """One row for each block of at most about ``rows_each`` members of a bucket."""
        sizes = found.groupBy("bucket").agg(F.ceil(F.count("*") / rows_each).alias("blocks"))
        numbered = found.join(sizes, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        return numbered.groupBy("bucket", "block").agg(F.collect_list(F.struct("id", "vector")).alias(name)).drop("block")

    def met(queries: DataFrame, members: DataFrame) -> DataFrame:
        """(query_id, id, score) of the best pairs in each common bucket."""
        pairs = blocks(queries, QUERY_BLOCK, "queries").join(blocks(members, CANDIDATE_BLOCK, "members"), "bucket")
        return pairs.select("queries", "members").mapInArrow(compare, "query_id long, id long, score double")

    def ranked(found: DataFrame) -> DataFrame:
        nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        return (found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
                .select("query_id", F.row_number().over(nearest_first).alias("rank"), "id", "score").where(F.col("rank") <= wanted))

    members = vectors.select("id", "vector", F.explode(filed("vector")).alias("bucket"))
    queries = vectors.where("is_query").select("id", "vector")
    likely = stored(ranked(met(queries.select("*", F.explode(visited("vector")).alias("bucket")), members)), "likely-neighbours")
    reached = likely.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("found"), F.min("score").alias("last"))
    expected = length("vector") * (tables.similarity * tables.largest_norm)
    unsure = queries.join(reached, "id", "left").where(F.col("found").isNull() | (F.col("found") < wanted) | (F.col("last") < expected))
    others = met(unsure.select("id", "vector", F.explode(left_over("vector")).alias("bucket")), members.where(F.col("bucket") < tables.size))
    return ranked(likely.drop("rank").union(others))
