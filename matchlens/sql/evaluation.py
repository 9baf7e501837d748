"""Reference SQL for forecast evaluation."""

LATEST_FORECASTS = """
SELECT forecast_id, match_id, model, issued_at, team_a, team_b, p_a, p_draw, p_b, outcome
FROM forecasts
QUALIFY row_number() OVER (PARTITION BY match_id, model ORDER BY issued_at DESC, forecast_id DESC) = 1
"""

_SCORED = f"scored AS (SELECT * FROM ({LATEST_FORECASTS}) WHERE outcome IS NOT NULL)"
_TWO_WAY = ("two AS (SELECT model, p_a / (p_a + p_b + 1e-12) AS q, "
            "CASE WHEN outcome = 0 THEN 1.0 ELSE 0.0 END AS y FROM scored WHERE outcome IN (0, 2))")
_BINNED = ("binned AS (SELECT model, q, y, "
           + " + ".join(f"(CASE WHEN q >= {i} * 0.1 THEN 1 ELSE 0 END)" for i in range(1, 10))
           + " AS bin FROM two)")
_COMPLETE = ("complete AS (SELECT * FROM scored WHERE p_a IS NOT NULL AND p_draw IS NOT NULL "
             "AND p_b IS NOT NULL)")

NONDRAW_METRICS = f"""
WITH {_SCORED}, {_TWO_WAY}
SELECT model, count(*) AS n,
       avg(CASE WHEN (q > 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg((q - y) * (q - y)) AS brier,
       avg(-(y * ln(least(greatest(q, 1e-6), 1 - 1e-6))
             + (1 - y) * ln(1 - least(greatest(q, 1e-6), 1 - 1e-6)))) AS log_loss
FROM two GROUP BY model
"""

CALIBRATION_ERROR = f"""
WITH {_SCORED}, {_TWO_WAY}, {_BINNED},
per_bin AS (SELECT model, bin, count(*) AS n, avg(q) AS mq, avg(y) AS my FROM binned GROUP BY model, bin)
SELECT model, CAST(sum(n) AS BIGINT) AS n, sum(n * abs(my - mq)) / sum(n) AS ece FROM per_bin GROUP BY model
"""

CALIBRATION_CURVE = f"""
WITH {_SCORED}, {_TWO_WAY}, {_BINNED}
SELECT model, CAST(bin AS INTEGER) AS bin, count(*) AS n, avg(q) AS mean_pred, avg(y) AS observed
FROM binned GROUP BY model, bin HAVING count(*) >= 5
"""

MULTICLASS_ACCURACY = f"""
WITH {_SCORED}, {_COMPLETE}
SELECT model, count(*) AS n,
       avg(CASE WHEN (CASE WHEN p_a >= p_draw AND p_a >= p_b THEN 0 WHEN p_draw >= p_b THEN 1 ELSE 2 END)
                     = outcome THEN 1.0 ELSE 0.0 END) AS accuracy
FROM complete GROUP BY model
"""

MULTICLASS_LOG_LOSS = f"""
WITH {_SCORED}, {_COMPLETE}
SELECT model, count(*) AS n,
       avg(-ln(least(greatest(CASE outcome WHEN 0 THEN p_a WHEN 1 THEN p_draw ELSE p_b END, 1e-15),
                     1 - 1e-15))) AS log_loss
FROM complete GROUP BY model
"""

MULTICLASS_BRIER = f"""
WITH {_SCORED}, {_COMPLETE}
SELECT model, count(*) AS n,
       avg(power(p_a - CASE WHEN outcome = 0 THEN 1 ELSE 0 END, 2)
           + power(p_draw - CASE WHEN outcome = 1 THEN 1 ELSE 0 END, 2)
           + power(p_b - CASE WHEN outcome = 2 THEN 1 ELSE 0 END, 2)) AS brier
FROM complete GROUP BY model
"""

BINARY_METRICS = f"""
WITH {_SCORED},
c AS (SELECT model, count(*) AS n,
             CAST(count(*) FILTER (WHERE p_a > 0.5 AND outcome = 0) AS DOUBLE) AS tp,
             CAST(count(*) FILTER (WHERE p_a > 0.5 AND outcome <> 0) AS DOUBLE) AS fp,
             CAST(count(*) FILTER (WHERE p_a <= 0.5 AND outcome = 0) AS DOUBLE) AS fn,
             CAST(count(*) FILTER (WHERE p_a <= 0.5 AND outcome <> 0) AS DOUBLE) AS tn
      FROM scored GROUP BY model)
SELECT model, n, (tp + tn) / n AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1
FROM c
"""

ROC_AUC = f"""
WITH {_SCORED},
pos AS (SELECT model, p_a FROM scored WHERE outcome = 0),
neg AS (SELECT model, p_a FROM scored WHERE outcome <> 0),
counts AS (SELECT model, count(*) FILTER (WHERE outcome = 0) AS n_pos,
                  count(*) FILTER (WHERE outcome <> 0) AS n_neg FROM scored GROUP BY model),
wins AS (SELECT pos.model, sum(CASE WHEN pos.p_a > neg.p_a THEN 1.0
                                    WHEN pos.p_a = neg.p_a THEN 0.5 ELSE 0 END) AS w
         FROM pos JOIN neg ON pos.model = neg.model GROUP BY pos.model)
SELECT counts.model, n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN w / (n_pos * n_neg) END AS auc
FROM counts LEFT JOIN wins ON counts.model = wins.model
"""

MATCH_VERDICT = """
SELECT forecast_id, abs(p_a - p_b) * 100 AS margin, abs(p_a - p_b) * 100 < 5 AS is_close,
       CASE WHEN abs(p_a - p_b) * 100 < 5 THEN NULL WHEN p_a > p_b THEN team_a ELSE team_b END AS favourite,
       CASE WHEN abs(p_a - p_b) * 100 < 5 THEN NULL WHEN p_a > p_b THEN team_b ELSE team_a END AS rival
FROM forecasts
"""

EVALUATION_SQL = {
    "latest_forecasts": LATEST_FORECASTS,
    "nondraw_metrics": NONDRAW_METRICS,
    "calibration_error": CALIBRATION_ERROR,
    "calibration_curve": CALIBRATION_CURVE,
    "multiclass_accuracy": MULTICLASS_ACCURACY,
    "multiclass_log_loss": MULTICLASS_LOG_LOSS,
    "multiclass_brier": MULTICLASS_BRIER,
    "binary_metrics": BINARY_METRICS,
    "roc_auc": ROC_AUC,
    "match_verdict": MATCH_VERDICT,
}
