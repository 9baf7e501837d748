"""Silver and gold rules on small rows built here, including odd ones,
checked against a brute-force pandas version of each rule."""

import datetime as dt
import math

import pandas as pd
import pytest

from matchlens.operators import encoding, refine
from matchlens.operators.refine import gold_enrich, latest_deliveries, silver_refine
from matchlens.schemas import BRONZE_SCHEMA, GOLD_COLUMNS, SILVER_COLUMNS


def _bronze(spark, rows):
    full = []
    for r in rows:
        base = {f.name: None for f in BRONZE_SCHEMA.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in BRONZE_SCHEMA.fields))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def _row(pid, mid, day, team, goals, rating, result="W", position="Forward", ts=0, **kw):
    return dict(player_id=pid, match_id=mid, match_date=day, team=team, opponent_team="Opp",
                goals=goals, player_rating=rating, match_result=result, position=position,
                goals_team=2, goals_opponent=1, minutes_played=90, assists=1, shots=kw.pop("shots", 2),
                key_passes=0, market_value_eur=kw.pop("mv", 1e6),
                ingested_at=dt.datetime(2026, 1, 1) + dt.timedelta(seconds=ts), **kw)


@pytest.fixture(scope="module")
def bronze(spark):
    rows = [
        _row(1, 100, "2020-01-01", "T", 1, 7.0),
        _row(1, 101, "2020-01-05", "T", 0, None, result="D"),
        _row(1, 102, "2020-01-05", "T", 2, 8.0, result="w"),          # unknown result code
        _row(1, 103, "2020-02-30", "T", None, 6.0),                    # not a real day
        _row(1, 104, "2020-03-01", "T", 1, float("nan"), shots=0),     # NaN rating, no shots
        _row(2, 100, "2020-01-01", "T", 0, 6.5, position=None, mv=float("nan")),
        _row(2, 100, "2020-01-01", "T", 0, 6.5, position=None, mv=float("nan")),  # exact copy
        _row(3, 105, "", "U", 3, 9.0, result=None, position="Defender", mv=5e6),
    ]
    return _bronze(spark, rows)


def test_silver_rules(bronze):
    s = silver_refine(bronze)
    assert s.columns == SILVER_COLUMNS
    rows = s.orderBy("player_id", "match_id").collect()
    assert len(rows) == 8
    by = {(r.player_id, r.match_id): r for r in rows}
    assert by[(1, 103)].match_date is None and by[(3, 105)].match_date is None
    assert by[(1, 100)].match_date == dt.date(2020, 1, 1)
    assert by[(1, 101)].player_rating == 0.0                  # null rating filled
    assert by[(1, 104)].player_rating == 0.0                  # NaN becomes null, then 0
    assert by[(1, 104)].goal_per_shot == 0.0
    assert by[(1, 103)].scored_goal == 0 and by[(1, 103)].goal_per_shot is None
    assert (by[(1, 102)].team_won, by[(1, 102)].team_draw, by[(1, 102)].team_lost) == (0, 0, 0)
    assert (by[(1, 101)].team_draw, by[(3, 105)].team_won) == (1, 0)
    assert by[(2, 100)].market_value_eur is None and by[(2, 100)].high_value_player == 0
    assert by[(3, 105)].high_value_player == 1 and by[(1, 100)].high_value_player == 0


def _brute_gold(silver: pd.DataFrame) -> pd.DataFrame:
    out = []
    for _, r in silver.iterrows():
        same_player = silver[silver.player_id == r.player_id]
        if pd.isna(r.match_date):
            upto = same_player[same_player.match_date.isna()]
        else:
            upto = same_player[same_player.match_date.isna() | (same_player.match_date <= r.match_date)]
        team_rows = silver[silver.team == r.team]
        if pd.isna(r.match_date):
            team_upto = team_rows[team_rows.match_date.isna()]
        else:
            team_upto = team_rows[team_rows.match_date.isna() | (team_rows.match_date <= r.match_date)]
        pos = silver[silver.position == r.position] if r.position is not None else silver.iloc[0:0]
        out.append(dict(
            player_id=r.player_id, match_id=r.match_id, player_games_played=len(upto),
            player_total_goals=upto.goals.sum(min_count=1), player_avg_rating=upto.player_rating.mean(),
            team_games_played=len(team_upto), team_total_wins=team_upto.team_won.sum(),
            position_avg_goals=pos.goals.mean() if len(pos) else None))
    return pd.DataFrame(out)


def test_gold_windows_match_brute_force(bronze):
    silver = silver_refine(bronze)
    gold = gold_enrich(silver)
    assert gold.columns == GOLD_COLUMNS
    got = gold.toPandas()
    want = _brute_gold(silver.toPandas())
    cols = ["player_games_played", "player_total_goals", "player_avg_rating", "team_games_played",
            "team_total_wins", "position_avg_goals"]
    g = got.sort_values(["player_id", "match_id"]).reset_index(drop=True)
    w = want.sort_values(["player_id", "match_id"]).reset_index(drop=True)
    for c in cols:
        for x, y in zip(g[c], w[c]):
            if (x is None or (isinstance(x, float) and math.isnan(x))) and (y is None or pd.isna(y)):
                continue
            assert float(x) == pytest.approx(float(y)), c


def test_recent_form_uses_three_previous_rows(spark):
    rows = [_row(7, 200 + i, f"2021-01-{i + 1:02d}", "T", i, float(i)) for i in range(6)]
    g = {r.match_id: r for r in gold_enrich(silver_refine(_bronze(spark, rows))).collect()}
    assert (g[200].player_recent_goals, g[200].player_recent_avg_rating) == (0, 0.0)
    assert g[203].player_recent_goals == 0 + 1 + 2
    assert g[205].player_recent_goals == 2 + 3 + 4
    assert g[205].player_recent_avg_rating == pytest.approx(3.0)


def test_latest_delivery_wins(spark):
    rows = [_row(1, 1, "2020-01-01", "T", 1, 7.0, ts=0), _row(1, 1, "2020-01-01", "T", 1, 9.0, ts=10),
            _row(1, 1, "2020-01-01", "T", 1, 9.0, ts=10), _row(2, 1, "2020-01-01", "T", 0, 5.0, ts=3)]
    latest = {r.player_id: r for r in latest_deliveries(_bronze(spark, rows)).collect()}
    assert len(latest) == 2 and latest[1].player_rating == 9.0


def test_correlations_match_pairwise_pandas(spark, data_root):
    import os

    import numpy as np

    from matchlens.operators.profiling import CORRELATED, correlation_matrix
    from matchlens.plans import layers

    gold = layers.gold(spark, os.path.join(data_root, "odd"))
    got = {(r.x, r.y): r for r in correlation_matrix(gold).collect()}
    assert len(got) == len(CORRELATED) ** 2
    pdf = gold.select(*CORRELATED).toPandas().astype("float64").replace([np.inf, -np.inf], np.nan)
    want = pdf.corr(min_periods=2)
    for x in CORRELATED:
        for y in CORRELATED:
            both = pdf[list(dict.fromkeys([x, y]))].dropna()
            assert got[(x, y)].n_pairs == len(both)
            if len(both) < 2 or both[x].std() == 0 or both[y].std() == 0:
                assert got[(x, y)].corr is None
            else:
                assert got[(x, y)].corr == pytest.approx(want.at[x, y], abs=1e-9)


def test_position_averages_go_to_the_rows(spark):
    silver = silver_refine(_bronze(spark, [_row(1, 1, "2026-01-01", "A", 1, 7.0)]))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = gold_enrich(silver)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [position" in plan


def _wide_shuffles(df):
    """How many shuffles of the plan carry more columns than a plan's text names."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return sum("Exchange hashpartitioning" in a and "more fields" in b for a, b in zip(lines, lines[1:]))


def test_gold_shuffles_whole_rows_once(spark):
    silver = silver_refine(_bronze(spark, [_row(1, 1, "2024-01-01", "A", 1, 7.0)]))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert _wide_shuffles(gold_enrich(silver)) == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_more_rows_are_merged_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(refine, "ROWS_A_TASK", 2)
    rows = _bronze(spark, [_row(p, m, "2024-01-01", "A", t, 7.0, ts=t) for p in range(10) for m in range(2) for t in range(2)])
    merged = refine.merge_deliveries(None, rows)
    assert merged.rdd.getNumPartitions() == 20
    assert sorted((r.player_id, r.match_id, r.goals) for r in merged.collect()) == [(p, m, 1) for p in range(10) for m in range(2)]


def test_both_labels_share_one_pass_over_gold(spark):
    gold = gold_enrich(silver_refine(_bronze(spark, [_row(p, 1, "2024-01-01", "A", p % 2, 7.0, "WL"[p // 2]) for p in range(4)])))
    enc = encoding.target_encoding(gold).cache()
    both = encoding.player_feature_matrix(gold, ["scored_goal", "team_won"], enc)
    assert _wide_shuffles(both) == 1
    each = [encoding.player_feature_matrix(gold, label, enc) for label in ("scored_goal", "team_won")]
    order = lambda df: sorted(map(str, df.collect()))
    assert order(both) == order(each[0].unionAll(each[1]))
