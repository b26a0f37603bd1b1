"""Exact top matches by inner product: a kNN join over Voronoi cells.

For one query, the largest inner products belong to the nearest vectors once every vector got one more
component that makes all of them equally long, so distances can rule vectors out.  Queries and vectors are
grouped by their nearest pivot.  Summaries of the cells (how far they reach, the few vectors nearest to each pivot) bound how far
away a query's matches can be, and with it which vectors of a cell a group of queries needs at all.  Only these are
sent to the group, in slices, and each slice is compared with the group's queries at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglift.llm.places import stored

#: Pivots come from a sample of this size; another sample changes the work, never the result.
PIVOTS = 64
#: Most queries that are compared together, and about as many vectors at a time.
GROUP_QUERIES, SLICE_ROWS = 2048, 16_384


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        out[row, :len(vector)] = vector
    return out


def _evened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with a last component that gives all of them the squared length ``longest``."""
    rest = np.maximum(longest - (vectors ** 2).sum(axis=1), 0)
    return np.c_[vectors, np.sqrt(rest)]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def needed_gaps(pivots: np.ndarray, reach: np.ndarray, near: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest distance from its pivot at which a vector can be among the ``k`` best of a query.

    ``reach`` is the largest distance of a query of each cell from its pivot, ``near`` the smallest distances of each cell's vectors.
    Both results have a row per query cell and a column per vector cell.
    """
    apart = _distances(pivots, pivots)
    slack = 1e-6 * (1 + apart.max() + reach.max())  # so that rounding never rules out a match
    low, high = np.empty_like(apart), np.empty_like(apart)
    for cell, (row, own) in enumerate(zip(apart, reach)):
        bounds = np.sort(np.concatenate([own + between + gaps for between, gaps in zip(row, near)]))
        farthest = bounds[k - 1] if len(bounds) >= k else np.inf
        low[cell], high[cell] = row - own - farthest - slack, row + own + farthest + slack
    return low, high


def query_groups(counts: dict[int, int], most: int = GROUP_QUERIES) -> list[tuple[list[int], int]]:
    """Cells of queries in groups of at most ``most`` queries, with the parts that a larger cell is cut into."""
    groups: list[tuple[list[int], int]] = []
    room = 0
    for cell, n in sorted(counts.items(), key=lambda item: -item[1]):
        if n > most:
            groups.append(([cell], -(-n // most)))
        elif n <= room:
            groups[-1][0].append(cell)
            room -= n
        else:
            groups.append(([cell], 1))
            room = most - n
    return groups


def top_matches(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``vector``) with the largest inner product for each query among them.

    A query is never its own match.  Components are whole numbers, so scores below 2^53 are exact; of equal scores the smaller
    ``vec_id`` wins.  Rows whose vector is NULL, or holds a NULL or a value that is not finite, take no part; shorter
    vectors count as filled up with zeros.  Rows that repeat an id are rows of their own.  Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; fewer than ``k`` where there are no more rows, and nothing without queries.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = stored(vectors.select("vec_id", F.coalesce(is_query, F.lit(False)).alias("is_query"), F.col("vector").cast("array<double>").alias("vector"))
                  .where(F.col("vector").isNotNull() & finite)
                  .withColumn("row", F.monotonically_increasing_id()), "vectors")
    spark, id_type = vectors.sparkSession, dict(rows.dtypes)["vec_id"]
    n_rows, n_queries, longest, width = rows.agg(F.count("*"), F.count_if("is_query"), F.max(squares), F.max(F.size("vector"))).first()
    if not n_queries:
        return spark.createDataFrame([], f"query_id {id_type}, rank int, vec_id {id_type}, score long")
    sample = rows.orderBy(F.xxhash64("row"), "row").limit(PIVOTS).select("vector").toPandas()["vector"]
    pivots = np.unique(_evened(_matrix(sample, width), longest), axis=0)

    def in_cells(some: DataFrame, name: str, last: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """Rows with their nearest pivot and the distance to it; ``last`` adds the last component."""
        def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                away = _distances(last(_matrix(batch["vector"], width)), pivots)
                yield batch.assign(cell=away.argmin(axis=1), gap=away.min(axis=1))

        return stored(some.select("row", "vec_id", "vector").mapInPandas(
            assign, f"row long, vec_id {id_type}, vector array<double>, cell int, gap double"), name)

    queries = in_cells(rows.where("is_query"), "queries", lambda points: np.c_[points, np.zeros(len(points))])
    given = in_cells(rows, "given", lambda points: _evened(points, longest))

    # Summaries: a few numbers for each pivot.  One match more than asked for, as the query itself may be among the nearest.
    asked = {r.cell: (r.n, r.reach) for r in queries.groupBy("cell").agg(F.count("*").alias("n"), F.max("gap").alias("reach")).collect()}
    nearest = Window.partitionBy("cell").orderBy("gap", "row")
    near: list[list[float]] = [[] for _ in pivots]
    for r in given.select("cell", "gap", F.row_number().over(nearest).alias("nth")).where(F.col("nth") <= k + 1).collect():
        near[r.cell].append(r.gap)
    reach = np.array([asked.get(cell, (0, 0.0))[1] for cell in range(len(pivots))])
    low, high = needed_gaps(pivots, reach, [np.array(gaps) for gaps in near], k + 1)

    slices = max(1, -(-n_rows // SLICE_ROWS))
    needs, members, number = [], [], 0
    for group, parts in query_groups({cell: n for cell, (n, _) in asked.items()}):
        for part in range(parts):
            members += [(cell, part, parts, number) for cell in group]
            needs += [(cell, number, float(low[group, cell].min()), float(high[group, cell].max())) for cell in range(len(pivots)) if near[cell]]
            number += 1
    needs = spark.createDataFrame(needs, "cell int, group int, low double, high double")
    members = spark.createDataFrame(members, "cell int, part int, parts int, group int")
    spread = F.pmod(F.xxhash64("row"), F.lit(slices)).cast("int")
    wanted = (given.join(needs, "cell").where("gap BETWEEN low AND high")
              .select("group", spread.alias("slice"), "row", "vec_id", "vector"))
    queries = (queries.join(members, "cell").where(F.pmod(F.xxhash64("row"), "parts") == F.col("part"))
               .select("group", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"), "row", "vec_id", "vector"))

    def compare(asking: pd.DataFrame, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["vec_id", "row"])
        table, ids, places, found = _matrix(part["vector"], width).T, part["vec_id"].to_numpy(), part["row"].to_numpy(), []
        for start in range(0, len(asking) if len(part) else 0, 256):
            some = asking.iloc[start:start + 256]
            scores = _matrix(some["vector"], width) @ table
            for query, query_id, own in zip(some["row"], some["vec_id"], scores):
                own[places == query] = -np.inf
                least = np.partition(own, -k)[-k] if len(own) > k else -np.inf
                above, equal = np.flatnonzero(own > least), np.flatnonzero((own == least) & (own > -np.inf))
                best = np.r_[above, equal[:k - len(above)]]
                found += [(query, query_id, places[at], ids[at], own[at]) for at in best]
        return pd.DataFrame(found, columns=["query", "query_id", "row", "vec_id", "score"])

    matches = (queries.groupBy("group", "slice").cogroup(wanted.groupBy("group", "slice"))
               .applyInPandas(compare, f"query long, query_id {id_type}, row long, vec_id {id_type}, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")
    return (matches.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score")))


def embedding_matches(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, compared as whole multiples of 1/256."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"))
    return top_matches(vectors, F.col("vec_id") % 50 == 0)
