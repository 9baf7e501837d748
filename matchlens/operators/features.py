"""The one builder of the 26 match features, shared by training and serving.

A side is described by a mapping from measure name to column; the builder
emits side-A levels, A-minus-B differences, head-to-head values from A's side
and the stage flag, in contract order and with contract types.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchlens.schemas import MATCH_FEATURE_LONGS, MATCH_FEATURES

SIDE_MEASURES = ["elo", "form5_ppg", "form5_gf", "form5_ga", "form5_xg", "form5_rating",
                 "form5_shots", "winrate", "rest_days", "matches_played", "squad_value",
                 "squad_age", "squad_height"]

# Head-to-head values when two teams have not met: no meetings, an even
# win share and no goal difference.
NEUTRAL_H2H = (0, 0.5, 0.0)


def feature_columns(a: Callable[[str], Column], b: Callable[[str], Column],
                    h2h_matches: Column, h2h_winrate_a: Column, h2h_gd_a: Column,
                    stage_knockout: Column) -> list[Column]:
    """The 26 feature columns, named and typed as the model contract says."""
    def diff(m):
        return a(m) - b(m)

    values = {
        "elo_a": a("elo"), "elo_b": b("elo"), "elo_diff": diff("elo"),
        "form5_ppg_a": a("form5_ppg"), "form5_ppg_b": b("form5_ppg"),
        "form5_ppg_diff": diff("form5_ppg"),
        "form5_gf_diff": diff("form5_gf"), "form5_ga_diff": diff("form5_ga"),
        "form5_xg_diff": diff("form5_xg"), "form5_rating_diff": diff("form5_rating"),
        "form5_shots_diff": diff("form5_shots"),
        "winrate_a": a("winrate"), "winrate_b": b("winrate"), "winrate_diff": diff("winrate"),
        "rest_days_a": a("rest_days"), "rest_days_b": b("rest_days"), "rest_diff": diff("rest_days"),
        "matches_played_a": a("matches_played"), "matches_played_b": b("matches_played"),
        "h2h_matches": h2h_matches, "h2h_winrate_a": h2h_winrate_a, "h2h_gd_a": h2h_gd_a,
        "squad_value_diff": diff("squad_value"), "squad_age_diff": diff("squad_age"),
        "squad_height_diff": diff("squad_height"),
        "stage_knockout": stage_knockout,
    }
    return [values[n].cast("long" if n in MATCH_FEATURE_LONGS else "double").alias(n)
            for n in MATCH_FEATURES]


def oriented_h2h(team_a: Column, team_1: Column, matches: Column, wins_1: Column,
                 wins_2: Column, gd_1: Column) -> tuple[Column, Column, Column]:
    """Head-to-head totals of a sorted pair seen from side A: meetings, A's win
    share and A's mean goal difference; no row or no meetings is neutral."""
    n = F.coalesce(matches, F.lit(0)).cast("long")
    a_is_1 = team_a == team_1
    wins_a = F.when(a_is_1, wins_1).otherwise(wins_2)
    gd_a = F.when(a_is_1, gd_1).otherwise(-gd_1)
    met = n > 0
    return (n,
            F.when(met, wins_a / n).otherwise(F.lit(NEUTRAL_H2H[1])),
            F.when(met, gd_a / n).otherwise(F.lit(NEUTRAL_H2H[2])))
