"""Serving: validate fixture requests, build their features in both
orientations, score them symmetrically and explain the result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlens.operators.features import feature_columns, oriented_h2h

# Rest given to both sides of a requested fixture: serving has no match date.
SERVING_REST_DAYS = 4.0
CLOSE_MARGIN = 5.0


def _clean(c: Column) -> Column:
    """Name trimmed of white space (Unicode aware) and lower-cased."""
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def fixture_validation(fixtures: DataFrame, team_state: DataFrame) -> DataFrame:
    """One row per fixture: resolved team names and the first failing status
    of missing_team, unknown_team, same_team, else ok."""
    names = team_state.groupBy(_clean(F.col("team")).alias("_key")) \
        .agg(F.min("team").alias("_resolved"))
    na = names.select(F.col("_key").alias("_key_a"), F.col("_resolved").alias("_res_a"))
    nb = names.select(F.col("_key").alias("_key_b"), F.col("_resolved").alias("_res_b"))
    f = fixtures.withColumns({"_ka": _clean(F.col("team_a")), "_kb": _clean(F.col("team_b"))})
    f = f.join(na, f["_ka"] == na["_key_a"], "left").join(nb, f["_kb"] == nb["_key_b"], "left")
    missing = F.coalesce(F.col("_ka"), F.lit("")).eqNullSafe("") | F.coalesce(F.col("_kb"), F.lit("")).eqNullSafe("")
    status = (F.when(missing, F.lit("missing_team"))
              .when(F.col("_res_a").isNull() | F.col("_res_b").isNull(), F.lit("unknown_team"))
              .when(F.col("_res_a") == F.col("_res_b"), F.lit("same_team"))
              .otherwise(F.lit("ok")))
    return f.select("fixture_id", F.col("_res_a").alias("team_a"), F.col("_res_b").alias("team_b"),
                    F.coalesce(F.col("stage_knockout"), F.lit(1)).cast("long").alias("stage_knockout"),
                    status.alias("status"))


def _oriented(valid: DataFrame) -> DataFrame:
    both = F.array(
        F.struct(F.lit("ab").alias("orientation"), F.col("team_a").alias("a"), F.col("team_b").alias("b")),
        F.struct(F.lit("ba").alias("orientation"), F.col("team_b").alias("a"), F.col("team_a").alias("b")))
    return valid.select("fixture_id", "stage_knockout", F.inline(both))


def _with_state(oriented: DataFrame, team_state: DataFrame, h2h: DataFrame) -> DataFrame:
    sa = team_state.select(*[F.col(c).alias(f"A_{c}") for c in team_state.columns])
    sb = team_state.select(*[F.col(c).alias(f"B_{c}") for c in team_state.columns])
    out = oriented.join(sa, oriented["a"] == sa["A_team"]).join(sb, oriented["b"] == sb["B_team"])
    return out.join(h2h, (F.least("a", "b") == h2h["team_1"]) & (F.greatest("a", "b") == h2h["team_2"]),
                    "left")


def fixture_features(valid_fixtures: DataFrame, team_state: DataFrame, h2h: DataFrame,
                     rest_days: float = SERVING_REST_DAYS) -> DataFrame:
    """Two rows per valid fixture (orientation ab and ba) with the 26 features."""
    joined = _with_state(_oriented(valid_fixtures.filter(F.col("status") == "ok")), team_state, h2h)

    def side(prefix):
        def get(measure):
            if measure == "rest_days":
                return F.lit(rest_days)
            return F.col(f"{prefix}_{measure}")
        return get

    n, wr, gd = oriented_h2h(F.col("a"), F.col("team_1"), F.col("matches"), F.col("wins_1"),
                             F.col("wins_2"), F.col("gd_1"))
    return joined.select("fixture_id", "orientation", F.col("a").alias("team_a"),
                         F.col("b").alias("team_b"),
                         *feature_columns(side("A"), side("B"), n, wr, gd, F.col("stage_knockout")))


def matchup_report(valid_fixtures: DataFrame, team_state: DataFrame, h2h: DataFrame) -> DataFrame:
    """Headline numbers per side, relative form bars and the head-to-head split."""
    ok = valid_fixtures.filter(F.col("status") == "ok").select(
        "fixture_id", "stage_knockout", F.lit("ab").alias("orientation"),
        F.col("team_a").alias("a"), F.col("team_b").alias("b"))
    j = _with_state(ok, team_state, h2h)

    def rel(m, x, y):
        return F.col(f"{x}_{m}") / F.greatest(F.col(f"A_{m}"), F.col(f"B_{m}"), F.lit(1e-9))

    n = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    a_is_1 = F.col("a") == F.col("team_1")
    wins_a = F.coalesce(F.when(a_is_1, F.col("wins_1")).otherwise(F.col("wins_2")), F.lit(0)).cast("long")
    wins_b = F.coalesce(F.when(a_is_1, F.col("wins_2")).otherwise(F.col("wins_1")), F.lit(0)).cast("long")
    draws = F.coalesce(F.col("draws"), F.lit(0)).cast("long")

    def share(c):
        return F.when(n > 0, c / n)

    bars = []
    for m, short in [("form5_ppg", "ppg"), ("form5_gf", "gf"), ("form5_ga", "ga"),
                     ("form5_xg", "xg"), ("form5_rating", "rating")]:
        bars += [rel(m, "A", "B").alias(f"rel_{short}_a"), rel(m, "B", "A").alias(f"rel_{short}_b")]
    return j.select(
        "fixture_id", F.col("a").alias("team_a"), F.col("b").alias("team_b"),
        F.col("A_elo").alias("elo_a"), F.col("B_elo").alias("elo_b"),
        (F.col("A_winrate") * 100).alias("win_pct_a"), (F.col("B_winrate") * 100).alias("win_pct_b"),
        F.col("A_form5_ppg").alias("form5_ppg_a"), F.col("B_form5_ppg").alias("form5_ppg_b"),
        (F.col("A_squad_value") / 1e6).alias("value_m_a"), (F.col("B_squad_value") / 1e6).alias("value_m_b"),
        *bars,
        n.alias("h2h_n"), wins_a.alias("h2h_wins_a"), draws.alias("h2h_draws"), wins_b.alias("h2h_wins_b"),
        share(wins_a).alias("share_wins_a"), share(draws).alias("share_draws"),
        share(wins_b).alias("share_wins_b"),
    )


def verdict_columns(team_a: Column, team_b: Column, p_a: Column, p_b: Column,
                    close_margin: float = CLOSE_MARGIN) -> list[Column]:
    """margin (points between the sides), is_close, favourite and rival."""
    margin = F.abs(p_a - p_b) * 100
    close = margin < close_margin
    return [margin.alias("margin"), close.alias("is_close"),
            F.when(~close, F.when(p_a > p_b, team_a).otherwise(team_b)).alias("favourite"),
            F.when(~close, F.when(p_a > p_b, team_b).otherwise(team_a)).alias("rival")]


def match_verdict(forecasts: DataFrame) -> DataFrame:
    """Plain verdict of each logged forecast; the draw probability is ignored."""
    return forecasts.select("forecast_id", *verdict_columns(F.col("team_a"), F.col("team_b"),
                                                            F.col("p_a"), F.col("p_b")))


def symmetric_prediction(scored: DataFrame) -> DataFrame:
    """Average a fixture's two orientations so team order does not matter.

    ``scored`` has fixture_id, orientation, team_a, team_b and p0, p1, p2 for
    that orientation's side A win, draw and side B win. The ba row is mirrored
    (its p2 is the requested side A's win) before averaging.
    """
    ab = F.col("orientation") == "ab"
    mirrored = scored.select(
        "fixture_id",
        F.when(ab, F.col("team_a")).otherwise(F.col("team_b")).alias("_ta"),
        F.when(ab, F.col("team_b")).otherwise(F.col("team_a")).alias("_tb"),
        F.when(ab, F.col("p0")).otherwise(F.col("p2")).alias("_pa"),
        F.col("p1").alias("_pd"),
        F.when(ab, F.col("p2")).otherwise(F.col("p0")).alias("_pb"))
    combined = mirrored.groupBy("fixture_id").agg(
        F.first("_ta").alias("team_a"), F.first("_tb").alias("team_b"),
        (F.sum("_pa") / 2).alias("p_a"), (F.sum("_pd") / 2).alias("p_draw"),
        (F.sum("_pb") / 2).alias("p_b"))
    cols = verdict_columns(F.col("team_a"), F.col("team_b"), F.col("p_a"), F.col("p_b"))
    return combined.select("fixture_id", "team_a", "team_b", "p_a", "p_draw", "p_b", *cols[:3])
