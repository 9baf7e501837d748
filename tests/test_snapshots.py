"""Monthly ratings in batches against one replay of all matches."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from matchlens.operators.history import elo_ratings
from matchlens.operators.matches import team_match_rollup, valid_matches
from matchlens.operators.refine import silver_refine
from matchlens.plans.snapshots import read_snapshots, update_snapshots
from matchlens.session import shared_dir
from matchlens.sources.tables import published_parts, read_appearances
from tests.helpers import rows_equal


def full_replay(rows):
    """Each team's last rating up to the end of every month, from the ratings of all matches."""
    elo = elo_ratings(valid_matches(team_match_rollup(silver_refine(rows)))).toPandas()
    elo["month"] = [d.replace(day=1) for d in elo["match_date"]]
    elo = elo.sort_values(["match_date", "match_id"])
    found = []
    for month in sorted(set(elo["month"])):
        past = elo[elo["month"] <= month].groupby("team")
        last = past["elo_after"].last().rename("elo").reset_index()
        found.append(last.assign(month=month, matches_played=past.size().to_numpy()))
    return pd.concat(found)


def test_batches_equal_a_full_replay(spark, sf001):
    shared_dir(spark)
    rows = read_appearances(spark, f"{sf001}/appearances.parquet").where("match_date < '2016'").cache()
    name = f"snapshots-test-{dt.datetime.now().timestamp()}"
    cut = F.lit(dt.datetime(2015, 1, 1))
    late = rows.where("ingested_at < '2015-01-01'").agg(F.max_by("match_id", "match_date")).first()[0]
    first = rows.where((F.col("ingested_at") < cut) & (F.col("match_id") != late))
    assert update_snapshots(spark, name, first) == read_snapshots(spark, name).agg(F.min("month")).first()[0]
    before = published_parts(spark, name)
    # The match left out arrives late; only its month and later ones are written again.
    month = update_snapshots(spark, name, rows.where((F.col("ingested_at") < cut) & (F.col("match_id") == late)))
    after = published_parts(spark, name)
    kept = [p for p in before if p.startswith("month/") and p < f"month/{month}"]
    assert kept and all(after[p] == before[p] for p in kept)
    assert update_snapshots(spark, name, first) is None and published_parts(spark, name) == after
    update_snapshots(spark, name, rows.where(F.col("ingested_at") >= cut))
    assert rows_equal(read_snapshots(spark, name).toPandas(), full_replay(rows), ["month", "team"]) == []
