"""How hard each checkpoint is for a typical player, whoever happened to fight there.

A checkpoint that only strong players reach looks easy by its win rate.  So each player gets a strength and each
checkpoint a difficulty, fitted together: the player wins with probability 1 / (1 + exp(difficulty - strength)).

Players are many and each has few battles, so their strengths are solved in parallel on the cluster, for given
difficulties.  Checkpoints are game content, a few hundred whatever the number of players; Newton's method moves all their
difficulties at once, from sums over players that Spark adds up.  A handful of passes reaches the minimum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglift.plans.workspace import cut_lineage
from loglift.reports.gameplay import battle_rows, is_win

#: Players whose battles are held as one dense table of players by checkpoints.
BLOCK = 1000


def strengths(battles: np.ndarray, wins: np.ndarray, difficulty: np.ndarray) -> np.ndarray:
    """Each player's best strength; ``battles`` and ``wins`` have a row per player and a column per checkpoint."""
    high = battles.sum(axis=1) + 1.0
    low, s = -high, np.zeros(len(battles))
    for _ in range(200):
        p = 1 / (1 + np.exp(np.clip(difficulty - s[:, None], -700, 700)))
        slope = s + (battles * p - wins).sum(axis=1)
        low, high = np.where(slope < 0, s, low), np.where(slope >= 0, s, high)
        new = s - slope / (1 + (battles * p * (1 - p)).sum(axis=1))
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        done, s = np.abs(new - s).max(initial=0) < 1e-11, new
        if done:
            break
    return s


def _pass(players: DataFrame, difficulty: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, float]:
    """The total to minimise, its slope and curvature by difficulty, and the mean strength, at the best strengths."""
    size = len(difficulty)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, loss, strength, count = np.zeros((size + 1, size)), 0.0, 0.0, 0
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                fights = batch["fights"].iloc[start:start + BLOCK]
                battles, wins = np.zeros((2, len(fights), size))
                for player, own in enumerate(fights):
                    for fight in own:
                        battles[player, fight["spot"]], wins[player, fight["spot"]] = fight["battles"], fight["wins"]
                s = strengths(battles, wins, difficulty)
                odds = s[:, None] - difficulty
                p = 1 / (1 + np.exp(np.clip(-odds, -700, 700)))
                weight = battles * p * (1 - p)
                sums[size] += (wins - battles * p).sum(axis=0)
                sums[:size] += np.diag(weight.sum(axis=0)) - weight.T @ (weight / (1 + weight.sum(axis=1))[:, None])
                loss += (battles * np.logaddexp(0, odds) - wins * odds).sum() + (s ** 2).sum() / 2
                strength, count = strength + s.sum(), count + len(s)
        at = np.flatnonzero(sums)
        yield pd.DataFrame({"at": np.r_[at, -1, -2, -3], "value": np.r_[sums.ravel()[at], loss, strength, count]})

    found = players.select("fights").mapInPandas(add_up, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    values = dict(zip(found["at"], found["value"]))
    sums = np.zeros((size + 1) * size)
    inside = found[found["at"] >= 0]
    sums[inside["at"].to_numpy()] = inside["value"]
    sums = sums.reshape(size + 1, size)
    return (values[-1] + (difficulty ** 2).sum() / 2, sums[size] + difficulty, sums[:size] + np.eye(size),
            values[-2] / max(values[-3], 1))


def difficulty_of(battles: DataFrame, tolerance: float = 1e-7) -> DataFrame:
    """Battles, wins, win rate and a typical player's win rate per checkpoint.

    ``battles`` has ``user_id``, ``map_id``, ``check_id`` and ``won``, none of them NULL.  Strengths and difficulties are drawn towards
    zero by half their squares, so a checkpoint with few battles stays near the middle.
    """
    spark, place = battles.sparkSession, ["map_id", "check_id"]
    pairs = cut_lineage(battles.groupBy("user_id", *place).agg(F.count("*").alias("battles"), F.count_if("won").alias("wins")))
    spots = pairs.groupBy(*place).agg(F.sum("battles").alias("battles"), F.sum("wins").alias("wins")).orderBy(*place).toPandas()
    shape = "map_id bigint, check_id bigint, battles bigint, wins bigint, win_rate double, typical_win_rate double"
    if spots.empty:
        return spark.createDataFrame([], shape)
    numbers = spark.createDataFrame(spots[place].assign(spot=range(len(spots))), "map_id bigint, check_id bigint, spot int")
    players = cut_lineage(pairs.join(numbers, place).groupBy("user_id").agg(F.collect_list(F.struct("spot", "battles", "wins")).alias("fights")))

    difficulty = np.zeros(len(spots))
    loss, slope, curve, typical = _pass(players, difficulty)
    while True:
        step = np.linalg.solve(curve, slope)
        if np.abs(step).max() < tolerance:
            break
        after = _pass(players, difficulty - step)
        while after[0] > loss + 1e-9 * abs(loss):  # the step went past the minimum
            step /= 2
            after = _pass(players, difficulty - step)
        difficulty = difficulty - step
        loss, slope, curve, typical = after
    return spark.createDataFrame(spots.assign(win_rate=spots["wins"] / spots["battles"],
                                              typical_win_rate=1 / (1 + np.exp(difficulty - typical))), shape)


def checkpoint_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """How hard each checkpoint is for a typical player."""
    named = " AND ".join(f"{c} IS NOT NULL" for c in ("user_id", "map_id", "check_id", "battle_result"))
    return difficulty_of(battle_rows(spark, root).where(named).select("user_id", "map_id", "check_id", is_win(F.col("battle_result")).alias("won")))
