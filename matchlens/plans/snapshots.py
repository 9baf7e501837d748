"""Monthly Elo snapshots that follow the feed: a late match replays only the months from its own on."""

from __future__ import annotations

import datetime
import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.operators.matches import team_match_rollup, valid_matches
from matchlens.operators.refine import silver_refine
from matchlens.operators.snapshots import RATING, monthly_ratings, rated_matches
from matchlens.plans import layers
from matchlens.session import fresh_path, shared_dir
from matchlens.sources.tables import publish_together, published_parts

log = logging.getLogger(__name__)
DELIVERY = ["player_id", "match_id", "ingested_at"]


def _stored(df: DataFrame, name: str) -> str:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return path


def update_snapshots(spark: SparkSession, name: str, batch: DataFrame) -> datetime.date | None:
    """Add a batch of appearance rows to the snapshots stored under ``name``.

    Only matches with new rows are checked again. Replay starts from the last snapshot
    before the month of the earliest match that changed; earlier months keep their files.
    Returns that month, or None if no match changed. Known rows are ignored.
    """
    shared_dir(spark)
    parts = published_parts(spark, name)
    months = {datetime.date.fromisoformat(p.split("/")[1]): path for p, path in parts.items() if p.startswith("month/")}
    batches = [path for p, path in parts.items() if p.startswith("deliveries/")]
    known = spark.read.schema(batch.schema).parquet(*batches) if batches else None
    new = batch if known is None else batch.join(known.select(*DELIVERY), DELIVERY, "left_anti")
    path = _stored(new, "snapshot-deliveries")
    new = spark.read.schema(batch.schema).parquet(path)
    if new.isEmpty():
        return None
    parts[f"deliveries/{len(batches):06d}"] = path

    touched = new.select("match_id").distinct()
    rows = (new if known is None else new.unionByName(known)).join(touched, "match_id", "left_semi")
    now = rated_matches(valid_matches(team_match_rollup(silver_refine(rows)))).checkpoint()
    stored = spark.read.schema(now.schema).parquet(parts["matches"]) if "matches" in parts else now.limit(0)
    before = stored.join(touched, "match_id", "left_semi")
    changed = before.exceptAll(now).unionByName(now.exceptAll(before))
    first = changed.agg(F.trunc(F.min("match_date"), "month")).first()[0]
    if first is not None:
        parts["matches"] = _stored(stored.join(touched, "match_id", "left_anti").unionByName(now), "snapshot-matches")
        later = spark.read.schema(now.schema).parquet(parts["matches"]).where(F.col("match_date") >= F.lit(first))
        start = max((m for m in months if m < first), default=None)
        ratings = monthly_ratings(later, spark.read.schema(RATING).parquet(months[start]) if start else None)
        path = fresh_path(spark, "elo-snapshots")
        ratings.withColumn("at", F.col("month")).write.partitionBy("at").parquet(path)
        replayed = [r[0] for r in later.select(F.trunc("match_date", "month")).distinct().collect()]
        parts = {p: old for p, old in parts.items() if not p.startswith("month/") or p < f"month/{first}"}
        parts |= {f"month/{m}": f"{path}/at={m}" for m in replayed}
        log.info("%s: replayed %d months from %s on", name, len(replayed), first)
    publish_together(spark, name, parts)
    return first


def read_snapshots(spark: SparkSession, name: str) -> DataFrame:
    """All stored snapshots: ``month``, ``team``, ``elo``, ``matches_played``."""
    paths = [path for p, path in published_parts(spark, name).items() if p.startswith("month/")]
    return spark.read.schema(RATING).parquet(*paths) if paths else spark.createDataFrame([], RATING)


def elo_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the snapshots of a delivery folder up to date, in batches as the rows arrived: the last two years one by one."""
    name = "elo-snapshots-" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    rows = layers.bronze(spark, data_dir)
    year = F.year("ingested_at")
    last = rows.agg(F.max(year)).first()[0]
    for batch in ([year < last - 1, year == last - 1, year == last] if last else []):
        update_snapshots(spark, name, rows.where(batch))
    return read_snapshots(spark, name)
