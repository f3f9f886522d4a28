"""Nearest neighbours by cross-polytope hashing.

A pseudo-random rotation, made of sign changes and fast Hadamard transforms, sends each unit
vector to the nearest of the signed axes. The axes under one or more rotations are its bucket,
and near vectors tend to share one. A query looks into the buckets nearest to it, in several
tables with rotations of their own, and ranks what it finds by the exact inner product.

How many rotations make a bucket, and how many buckets a query tries, is measured: a sample of
the queries is compared with all vectors, and the cheapest setting that finds RECALL of their
true neighbours is taken. Where queries have near neighbours, more rotations pay as the table
grows, and the share of vectors compared falls. Where they have none, as among random vectors,
no index of this kind helps, and that recall costs a comparison with most of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from promotally.llm.storage import read_table, written

TABLES = 2
# The share of true neighbours to find, and the queries and vectors of the sample it is measured on.
RECALL = 0.96
SAMPLE_QUERIES = 200
SAMPLE_VECTORS = 2_000
# Rotations that may make a bucket, and the buckets tried at most where there are several.
MOST_ROTATIONS = 3
MOST_TRIES = 256
# Sending a query to one more bucket costs about as much as comparing it with so many vectors.
TRY_COST = 50
# Rows of a bucket, and queries to it, that one task compares at a time.
BLOCK_ROWS = 20_000
_ENTRIES = "table int, bucket bigint, id bigint, vector binary"


class Setting(NamedTuple):
    """How to search: rotations in a bucket, buckets tried in each table, and the share of vectors met there."""

    rotations: int
    tries: int
    compared: float


def rotate(vectors: np.ndarray, table: int) -> np.ndarray:
    """The vectors, padded to a power of two, under the pseudo-random rotation of a table."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng([table, size]).choice([-1.0, 1.0], (3, size))
    for sign in signs:
        out *= sign
        half = 1
        while half < size:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            half *= 2
        out /= np.sqrt(size)
    return out


def _reach(vectors: np.ndarray, rotation: int) -> np.ndarray:
    """How far the vectors reach along each signed axis; 2i is axis i, and 2i + 1 its opposite."""
    turned = rotate(vectors, rotation)
    return np.stack([turned, -turned], axis=2).reshape(len(turned), -1)


def bucket_of(vectors: np.ndarray, table: int, rotations: int) -> np.ndarray:
    """Each vector's bucket in a table."""
    bucket = np.zeros(len(vectors), np.int64)
    for n in range(rotations):
        reach = _reach(vectors, table + TABLES * n)
        bucket = bucket * reach.shape[1] + reach.argmax(axis=1)
    return bucket


def buckets_near(vectors: np.ndarray, table: int, rotations: int, tries: int) -> np.ndarray:
    """The buckets nearest to each vector, nearest first, its own in front.

    A bucket is the farther the less the vector reaches along its axes than along the best ones.
    """
    axes = _reach(vectors[:1], table).shape[1]
    # A bucket with the axes ranked a, b, ... from 0 has (a + 1)(b + 1)... - 1 others before it.
    ranks = np.zeros((1, 0), np.int64)
    for _ in range(rotations):
        before = np.prod(ranks + 1, axis=1)
        ranks = np.concatenate([np.insert(ranks[before * (r + 1) <= tries], ranks.shape[1], r, axis=1)
                                for r in range(min(axes, tries))])
    bucket, distance = np.zeros((len(vectors), len(ranks)), np.int64), np.zeros((len(vectors), len(ranks)))
    for n in range(rotations):
        reach = _reach(vectors, table + TABLES * n)
        order = np.argsort(-reach, axis=1, kind="stable")[:, :tries]
        reach = np.take_along_axis(reach, order, axis=1)
        bucket = bucket * axes + order[:, ranks[:, n]]
        distance += ((reach[:, :1] - reach) ** 2)[:, ranks[:, n]]
    return np.take_along_axis(bucket, np.argsort(distance, axis=1, kind="stable")[:, :tries], axis=1)


def _vectors(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), -1)


def _filed(buckets):
    """Each row once for every bucket that buckets(vectors, table) gives it, a row of buckets per vector."""
    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 1000) for at in range(0, whole.num_rows, 1000)):
                for table in range(TABLES):
                    found = buckets(_vectors(batch["vector"].to_pylist()), table)
                    row = pa.array(np.repeat(np.arange(len(found)), found.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(found.size, table), pa.int32()), pa.array(found.reshape(-1)),
                         batch["id"].take(row), batch["vector"].take(row)], names=["table", "bucket", "id", "vector"])
    return filed


def _nearest(neighbours: int):
    """The best candidates of a bucket for each query to it."""
    def nearest(queries: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        if queries.num_rows and found.num_rows:
            ids, raw = found["id"].to_numpy(), np.array(found["vector"].to_pylist(), object)
            order = np.lexsort((ids, raw))
            ids, raw = ids[order], raw[order]
            # Equal vectors score alike, so only the smallest ids of each can be among the best.
            start = np.flatnonzero(np.append(True, raw[1:] != raw[:-1]))
            nth = np.arange(len(ids)) - np.repeat(start, np.diff(np.append(start, len(ids))))
            ids, raw = ids[nth <= neighbours], raw[nth <= neighbours]
            candidates = np.frombuffer(b"".join(raw), "<f8").reshape(len(raw), -1)
            asked = queries["id"].to_numpy()
            points = np.frombuffer(b"".join(queries["vector"].to_pylist()), "<f8").reshape(len(asked), -1)
            for at in range(0, len(asked), 200):
                near = points[at:at + 200] @ candidates.T
                near[asked[at:at + 200, None] == ids] = -np.inf
                bar = np.partition(near, -neighbours, axis=1)[:, -neighbours] if len(ids) > neighbours \
                    else np.full(len(near), -np.inf)
                # Rounding differs with a vector's place in the matrix, so the near-equal are scored again one by one.
                slack = 1e-9 * np.abs(near, where=np.isfinite(near), out=np.zeros_like(near)).max(axis=1)
                query, which = np.nonzero((near >= (bar - slack)[:, None]) & (near > -np.inf))
                score = (points[at + query] * candidates[which]).sum(axis=1)
                order = np.lexsort((ids[which], -score, query))
                query, which, score = query[order], which[order], score[order]
                nth = np.arange(len(query)) - np.searchsorted(query, query)
                best = nth < neighbours
                out.append(pa.table({"query_id": asked[at + query[best]], "vec_id": ids[which[best]], "score": score[best]}))
        return pa.concat_tables(out) if out else pa.table({
            "query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    return nearest


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector has the most common length and only finite numbers, not all zero."""
    finite = vectors.where(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                           & F.exists(vector, lambda x: x != 0))
    sizes = finite.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), "size").first()
    return finite.where(F.size(vector) == (sizes["size"] if sizes else 0))


def _packed(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("id").cast("bigint").alias("id"), F.col("vector").cast("array<double>").alias("vector")) \
        .where("id is not null").mapInArrow(_to_bytes, "id bigint, vector binary")


def _ranked(found: DataFrame, neighbours: int) -> DataFrame:
    """The best of the candidates found for each query."""
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours) \
        .select("query_id", "rank", "vec_id", "score")


def _places(tried: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """When each bucket is tried, from 0; the number of tries if never."""
    order = np.argsort(tried)
    at = order[np.minimum(np.searchsorted(tried, buckets, sorter=order), len(tried) - 1)]
    return np.where(tried[at] == buckets, at, len(tried))


def measured_setting(index: DataFrame, queries: DataFrame, neighbours: int) -> Setting:
    """The cheapest setting that finds RECALL of the true neighbours of a sample of the queries.

    Both tables have id and vector, the bytes of its numbers. The sample has SAMPLE_QUERIES
    queries, which are compared with all vectors, and SAMPLE_VECTORS vectors, which show how many a query
    meets. One rotation with all buckets tried finds everything, so there always is a setting.
    """
    def sample(rows: DataFrame, size: int) -> pa.Table:
        return rows.orderBy(F.xxhash64("id"), "id").limit(size).toArrow()

    asked, some = sample(queries, SAMPLE_QUERIES), sample(index, SAMPLE_VECTORS)
    nearest = _nearest(neighbours)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from nearest(asked, pa.Table.from_batches([batch])).to_batches()

    true = _ranked(index.mapInArrow(compare, "query_id bigint, vec_id bigint, score double"), neighbours)
    pairs = true.join(index, true["vec_id"] == index["id"]).select("query_id", "vector").toArrow()
    if not pairs.num_rows:
        return Setting(1, 1, 1.0)
    points, others, near = (_vectors(t["vector"].to_pylist()) for t in (asked, some, pairs))
    of, total = pairs["query_id"].to_numpy(), index.count()
    axes, settings = _reach(points[:1], 0).shape[1], []
    for rotations in range(1, MOST_ROTATIONS + 1):
        if rotations > 1 and axes ** rotations > total:
            break
        tries = axes if rotations == 1 else MOST_TRIES
        reached, met = np.full(len(near), tries), np.full((len(points), len(others)), tries)
        for table in range(TABLES):
            tried = buckets_near(points, table, rotations, tries)
            near_buckets, other_buckets = bucket_of(near, table, rotations), bucket_of(others, table, rotations)
            for i, query in enumerate(asked["id"].to_pylist()):
                own = np.flatnonzero(of == query)
                reached[own] = np.minimum(reached[own], _places(tried[i], near_buckets[own]))
                met[i] = np.minimum(met[i], _places(tried[i], other_buckets))
        last = int(np.sort(reached)[int(np.ceil(RECALL * len(near))) - 1])
        if last < tries:
            compared = float((met <= last).mean())
            settings.append((compared * total + TRY_COST * (last + 1), Setting(rotations, last + 1, compared)))
    return min(settings)[1]


def _compared(filed: DataFrame, asking: DataFrame, neighbours: int) -> DataFrame:
    """The best candidates for each query among the vectors of its buckets.

    Large buckets are cut into blocks, and each block of queries meets each block of vectors.
    """
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("table", "bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    # Written, so that Spark knows its size when it plans the joins.
    grid = written(blocks(filed, "vector_blocks").join(blocks(asking, "query_blocks"), ["table", "bucket"]), "blocks")
    own = F.pmod(F.xxhash64("id"), F.col("own")).cast("int")

    def dealt(rows: DataFrame, mine: str, other: str, mine_is: str, other_is: str) -> DataFrame:
        return rows.join(grid.withColumn("own", F.col(mine)), ["table", "bucket"]).select(
            "table", "bucket", "id", "vector", own.alias(mine_is),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other_is))

    keys = ["table", "bucket", "v", "q"]
    return dealt(asking, "query_blocks", "vector_blocks", "q", "v").groupBy(*keys) \
        .cogroup(dealt(filed, "vector_blocks", "query_blocks", "v", "q").groupBy(*keys)) \
        .applyInArrow(_nearest(neighbours), "query_id bigint, vec_id bigint, score double")


def nearest_neighbours(index: DataFrame, queries: DataFrame, neighbours: int) -> DataFrame:
    """For each query its nearest neighbours in index: query_id, rank from 1, vec_id and score.

    Both tables have id and vector (an array of numbers). The score is the inner product in
    double precision; ties go to the smaller id. A query finds no row of its own id, and fewer
    than neighbours only if index has no more: queries whose buckets hold too few are compared
    with all vectors. Rows with null, zero or non-finite vectors take no part, nor do those whose
    length is not the most common one of index. Of index rows with equal id the best counts. Equal
    queries are answered once.
    """
    vectors = _packed(usable(index, "vector"))
    size = vectors.select(F.octet_length("vector")).first()
    length = size[0] // 8 if size else 0
    asked = written(_packed(queries.where(F.size("vector") == length).transform(lambda q: usable(q, "vector")))
                    .dropDuplicates(["id"]), "queries")
    rotations, tries, _ = measured_setting(vectors, asked, neighbours)
    filed = written(vectors.mapInArrow(_filed(lambda v, table: bucket_of(v, table, rotations)[:, None]), _ENTRIES), "vectors")
    asking = written(asked.mapInArrow(_filed(lambda v, table: buckets_near(v, table, rotations, tries)), _ENTRIES), "queries")
    found = written(_ranked(_compared(filed, asking, neighbours), neighbours), "neighbours")
    full = found.where(F.col("rank") == neighbours).select("query_id")
    rest = asked.join(full, asked["id"] == full["query_id"], "left_anti")
    if rest.isEmpty():
        return found
    one = [F.lit(0).alias("table"), F.lit(0).cast("bigint").alias("bucket"), "id", "vector"]
    return found.join(full, "query_id", "left_semi").select(found.columns) \
        .unionByName(_ranked(_compared(vectors.select(*one), rest.select(*one), neighbours), neighbours))


def _to_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of equal length as the bytes of their double-precision numbers."""
    for batch in batches:
        if batch.num_rows:
            flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([v.tobytes() for v in flat + 0.0], pa.binary())],
                                             names=["id", "vector"])


def embedding_neighbours(spark: SparkSession, root: str, neighbours: int = 20) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, root, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where(F.col("id") % 20 == 0), neighbours)
