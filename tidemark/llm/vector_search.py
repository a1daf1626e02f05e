"""Exact top-k search over integer vectors by exhaustive term-at-a-time accumulation.

Candidates are cut into blocks, and each block is inverted: a term (a component's position)
lists the candidates that hold it and their weights. A query adds its weight times each
term's postings into one array of scores for the whole block; the k best are selected from
that array, and the blocks' winners are merged. Every query meets every candidate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, written

SCALE = 256
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 1024
FOUND = "query_id long, vec_id long, score long"


def _sparse(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, weight) of all non-zero components of a list column."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    weights = lists.flatten().to_numpy(zero_copy_only=False)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    terms = np.arange(len(weights)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    held = weights != 0
    return rows[held], terms[held], weights[held]


def _postings(rows, terms, weights, size: int) -> dict:
    """term -> (candidates, weights); a term that most candidates hold is kept as a full column."""
    order = np.argsort(terms, kind="stable")
    names, starts = np.unique(terms[order], return_index=True)
    found = {}
    for term, at in zip(names, np.split(order, starts[1:])):
        if 2 * len(at) > size:
            full = np.zeros(size, np.int64)
            full[rows[at]] = weights[at]
            found[term] = slice(None), full
        else:
            found[term] = rows[at], weights[at]
    return found


def block_winners(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best candidates of one block for each query of another."""
    ids = candidates["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    found = []
    if len(ids) and len(query_ids):
        postings = _postings(*_sparse(candidates["weights"]), len(ids))
        rows, terms, weights = _sparse(queries["weights"])
        bounds = np.searchsorted(rows, np.arange(len(query_ids) + 1))
        scores = np.empty(len(ids), np.int64)
        for query, (first, last) in enumerate(zip(bounds, bounds[1:])):
            scores[:] = 0
            for term, weight in zip(terms[first:last], weights[first:last]):
                if term in postings:
                    held, values = postings[term]
                    scores[held] += weight * values
            others = np.flatnonzero(ids != query_ids[query])
            if len(others) > k:  # all that tie with the k-th stay until ids decide
                mine = scores[others]
                others = others[mine >= np.partition(mine, len(mine) - k)[len(mine) - k]]
            best = others[np.lexsort((ids[others], -scores[others]))[:k]]
            found.append((np.full(len(best), query_ids[query]), ids[best], scores[best]))
    columns = [np.concatenate(part) for part in zip(*found)] if found else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """Each query's k candidates of highest inner product: query_id, rank, vec_id, score.

    Both inputs hold ``vec_id`` and ``weights`` (array of long, of any length; missing
    components count as 0), each id once. A query's own id is no candidate. Equal scores
    go to the smaller id. Sums wrap beyond 64 bits.
    """
    query_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    blocks = max(1, -(-candidates.count() // CANDIDATE_BLOCK))

    def placed(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return side.select("vec_id", "weights",
                           F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    pairs = ("query_block", "block")
    found = (placed(queries, "query_block", query_blocks, "block", blocks).groupBy(*pairs)
             .cogroup(placed(candidates, "block", blocks, "query_block", query_blocks).groupBy(*pairs))
             .applyInArrow(lambda a, b: block_winners(a, b, k), FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def integer_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``weights``: each component times ``scale``, rounded down.

    Vectors that are null or hold a null, NaN or infinite component are left out. Of rows
    that repeat an id the largest vector stays; components saturate at 64 bits.
    """
    sound = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    weights = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return vectors.where(sound).select(F.col(id_col).alias("vec_id"), weights.alias("weights")) \
        .groupBy("vec_id").agg(F.max("weights").alias("weights"))


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = written(integer_vectors(read_table(spark, data_dir, "embeddings")), "vectors")
    return nearest(vectors.where("vec_id % 50 = 0"), vectors, 5)
