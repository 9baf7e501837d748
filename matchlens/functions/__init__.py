"""Column expressions shared by the operators; all are Spark built-ins."""

from matchlens.functions.columns import (
    strict_date, nan_to_null, result_flag, points, elo_score, outcome_code,
    knockout_flag, side_coin, probability_bin, clip, safe_ratio, round_half_away,
    finite_or_null, norm_name,
)
