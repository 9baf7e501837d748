"""The scorer forecast sees nothing of the match it forecasts."""

import random

import pytest
from pyspark.sql import functions as F

from matchlens.ml import scorers
from matchlens.session import fresh_path


@pytest.fixture(scope="module")
def matches(spark):
    rows = [(m, m, "test" if m >= 300 else "train", "a", "b", float(m % 7), 0.5, None) for m in range(400)]
    return spark.createDataFrame(rows, "match_id long, seq long, split string, team_a string, team_b string, "
                                       "elo_diff double, form5_gf_diff double, form5_ga_diff double")


def appearances(spark, changed=None):
    """Two strikers and two keepers a match; from match ``changed`` on, everyone's numbers are others."""
    draw, rows = random.Random(1), []
    for m in range(400):
        for player, position in enumerate(["ST", "ST", "GK", None]):
            goals = int(position == "ST" and draw.random() < 0.6)
            if changed is not None and m >= changed:
                goals = 5 - goals
            rows.append((player, m, "ab"[player % 2], position, goals, goals * 2, int(goals > 0)))
    return (spark.createDataFrame(rows, "player_id long, match_id long, team string, position string, goals long, shots long, scored_goal int")
            .withColumns({"match_date": F.lit("2024-01-01").cast("date"), "preferred_foot": F.lit(None).cast("string"),
                          "tournament_stage": F.lit("Final"), "minutes_played": F.lit(90), "expected_goals_xg": F.lit(float("nan")),
                          "age": F.lit(20), "height_cm": F.lit(None).cast("int"), "weight_kg": F.lit(70), "market_value_eur": F.lit(1e6)}))


def test_later_numbers_change_no_earlier_forecast(spark, matches):
    path = fresh_path(spark, "scorers")
    before = scorers.scorer_features(appearances(spark), matches)
    scorers.save_scorers(spark, scorers.fit_scorers(before.where("split = 'train'")), path)
    after = scorers.scorer_features(appearances(spark, changed=350), matches)
    found = [{(r.player_id, r.match_id): r.p_goal for r in scorers.forecast_scorers(scorers.load_scorers(spark, path, rows), rows.where("split = 'test'"))
              .collect()} for rows in (before, after)]
    assert len(found[0]) == 400 and all(0 <= p <= 1 for p in found[0].values())
    early = [key for key in found[0] if key[1] <= 350]
    assert [found[0][k] for k in early] == pytest.approx([found[1][k] for k in early], abs=1e-12)
    assert found[0][0, 399] != found[1][0, 399]
    assert found[0][0, 300] > 0.4 and found[0][2, 300] < 0.1
    with pytest.raises(ValueError, match="elo_lead"):
        scorers.load_scorers(spark, path, before.drop("elo_lead"))


def test_averages_come_from_earlier_matches(spark, matches):
    rows = scorers.scorer_features(appearances(spark), matches).where("player_id = 0").orderBy("match_id").collect()
    played = {r.match_id: r.goals for r in appearances(spark).where("player_id = 0").collect()}
    usual = appearances(spark).where("match_id < 300").agg(F.avg("goals")).first()[0]
    for m in (0, 1, 255, 256, 399):
        assert rows[m].goals_a_match == pytest.approx((sum(played[i] for i in range(m)) + 5 * usual) / (m + 5))
