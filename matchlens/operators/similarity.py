"""Players whose play is most alike, by what they do per 90 minutes.

Comparing all players with all others would grow with their square. Instead, players are
put into cells around some of them. Everyone first looks into the nearest cells; only
cells that can hold someone nearer than those found are searched after that, so the
result is exact. Players with equal numbers are one point, searched once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLAY = ["goals", "assists", "shots", "key_passes", "successful_passes", "successful_dribbles", "successful_crosses",
        "tackles", "interceptions", "clearances", "aerial_duels_won", "saves"]
MOST_CELLS = 1024      # their centres go to every task
SEARCH_ROWS = 20_000   # searches of one cell in one group; more are split
POINT, FOUND = "pid long, at array<double>", "pid long, ids array<long>, square double"


def play_profiles(appearances: DataFrame, columns=PLAY, minutes: int = 90) -> DataFrame:
    """``player_id`` and ``at``: the columns per 90 minutes, each scaled to mean 0 and deviation 1 over all players.

    Takes players with at least ``minutes`` in all. Nulls count as 0, and so does a column without spread.
    """
    totals = appearances.where("player_id is not null").groupBy("player_id").agg(
        F.sum("minutes_played").alias("_minutes"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns])
    rates = totals.where(F.col("_minutes") >= minutes).select(
        "player_id", *[(F.col(c) * 90.0 / F.col("_minutes")).alias(c) for c in columns]).checkpoint()
    spread = rates.agg(*[f(c).alias(f"{name}_{c}") for c in columns for name, f in (
        ("mean", F.avg), ("deviation", F.stddev_pop), ("low", F.min), ("high", F.max))]).first()
    scaled = [(F.col(c) - spread[f"mean_{c}"]) / spread[f"deviation_{c}"]
              if spread[f"low_{c}"] != spread[f"high_{c}"] else F.lit(0.0) for c in columns]
    return rates.select("player_id", F.array(*scaled).alias("at"))


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of every row of ``a`` to every row of ``b``."""
    total = np.zeros((len(a), len(b)))
    for x, y in zip(a.T, b.T):
        total += (x[:, None] - y) ** 2
    return total


class _Cells:
    """Centre, radius and number of players of every cell."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        self.apart = np.sqrt(_squares(centres, centres))

    def assign(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            squares = _squares(np.stack(batch["at"]), self.centres)
            cell = squares.argmin(axis=1)
            yield batch.assign(cell=cell, off=np.sqrt(squares[np.arange(len(cell)), cell]))

    def measure(self, points: DataFrame) -> None:
        sizes = points.groupBy("cell").agg(F.max("off"), F.sum(F.size("ids"))).collect()
        self.radius, self.players = np.zeros(len(self.centres)), np.zeros(len(self.centres))
        for cell, radius, players in sizes:
            self.radius[cell], self.players[cell] = radius, players

    def plan(self, k: int, again: bool):
        """Which cells to search: the nearest that hold ``k`` players, or ``again`` all others within ``reach``."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for whole in batches:
                for start in range(0, len(whole), 1000):
                    batch = whole.iloc[start:start + 1000]
                    squares = _squares(np.stack(batch["at"]), self.centres)
                    order = squares.argsort(axis=1, kind="stable")
                    before = self.players[order].cumsum(axis=1) - self.players[order]
                    wanted = np.zeros(squares.shape, bool)
                    np.put_along_axis(wanted, order, before < k, axis=1)
                    if again:
                        own = order[:, 0]
                        with np.errstate(divide="ignore", invalid="ignore"):
                            border = (squares - squares[np.arange(len(own)), own][:, None]) / (2 * self.apart[own])
                        least = np.fmax(np.sqrt(squares) - self.radius, border)
                        wanted = ~wanted & (least <= batch["reach"].to_numpy()[:, None] + 1e-9)
                    row, cell = np.nonzero(wanted & (self.players > 0))
                    yield pd.DataFrame({"pid": batch["pid"].to_numpy()[row], "at": batch["at"].to_numpy()[row], "cell": cell})
        return run


def _search_cell(k: int):
    def run(searches: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if searches.empty or members.empty:
            return pd.DataFrame({"pid": [], "ids": [], "square": []})
        there, ids, parts = np.stack(members["at"]), members["ids"].to_numpy(), []
        step = max(1, 4_000_000 // len(there))
        for start in range(0, len(searches), step):
            part = searches.iloc[start:start + step]
            squares = _squares(np.stack(part["at"]), there)
            last = min(k, len(there)) - 1
            # Ties with the last one stay, so that ids can decide later.
            row, found = np.nonzero(squares <= np.partition(squares, last, axis=1)[:, last:last + 1])
            parts.append(pd.DataFrame({"pid": part["pid"].to_numpy()[row], "ids": ids[found], "square": squares[row, found]}))
        return pd.concat(parts)
    return run


def _search(visits: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest points of each visited cell. A cell with many visitors is searched in several groups."""
    visits = visits.checkpoint()
    groups = visits.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / SEARCH_ROWS).cast("int").alias("groups"))
    left = visits.join(F.broadcast(groups), "cell").withColumn("group", F.pmod(F.xxhash64("pid"), "groups").cast("int")).drop("groups")
    right = (points.join(F.broadcast(groups), "cell")
             .select("cell", "ids", "at", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("group")))
    return left.groupBy("cell", "group").cogroup(right.groupBy("cell", "group")).applyInPandas(_search_cell(k), FOUND)


def _nearest(found: DataFrame, k: int) -> DataFrame:
    """``pid`` and ``near``: its ``k`` nearest players in order, ties by id."""
    each = found.select("pid", "square", F.explode("ids").alias("id"))
    order = Window.partitionBy("pid").orderBy("square", "id")
    return (each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .groupBy("pid").agg(F.sort_array(F.collect_list(F.struct("square", "id"))).alias("near")))


def similar_players(profiles: DataFrame, k: int = 10) -> DataFrame:
    """Each player's ``k`` nearest others (all, if fewer) with their Euclidean distance; ties go to the smaller id."""
    profiles = profiles.checkpoint()
    # The first k + 1 players of a point are enough for anyone: one of them may be the asker.
    same = Window.partitionBy("at").orderBy("player_id")
    firsts = profiles.withColumn("rank", F.row_number().over(same)).where(F.col("rank") <= k + 1)
    points = firsts.groupBy("at").agg(F.min("player_id").alias("pid"), F.sort_array(F.collect_list("player_id")).alias("ids")).checkpoint()
    n = points.count()
    if n == 0:
        return profiles.select("player_id", F.col("player_id").alias("similar_id"), F.lit(0.0).alias("distance"))
    centres = points.orderBy(F.xxhash64("pid"), "pid").limit(min(MOST_CELLS, math.isqrt(n) + 1)).select("at").collect()
    cells = _Cells(np.array([r["at"] for r in centres]))
    points = points.select("pid", "at", "ids").mapInPandas(cells.assign, f"{POINT}, ids array<long>, cell int, off double").checkpoint()
    cells.measure(points)
    first = _search(points.select("pid", "at").mapInPandas(cells.plan(k + 1, False), f"{POINT}, cell int"), points, k + 1).checkpoint()
    last = F.when(F.size("near") > k, F.sqrt(F.get("near", F.lit(k))["square"])).otherwise(math.inf)
    reach = points.select("pid", "at").join(_nearest(first, k + 1).select("pid", last.alias("reach")), "pid")
    second = _search(reach.mapInPandas(cells.plan(k + 1, True), f"{POINT}, cell int"), points, k + 1)
    near = _nearest(first.unionByName(second), k + 1).join(points.select("pid", "at"), "pid")

    # Very many players may share a point, so each point's answer is laid out for 16 groups of them.
    spread = near.select("at", "near", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("part"))
    asked = profiles.withColumn("part", F.pmod(F.xxhash64("player_id"), F.lit(16)).cast("int"))
    others = F.slice(F.filter("near", lambda p: p["id"] != F.col("player_id")), 1, k)
    return (asked.join(spread, ["at", "part"]).select("player_id", F.explode(others).alias("p"))
            .select("player_id", F.col("p.id").alias("similar_id"), F.sqrt("p.square").alias("distance")))
