"""Declared schemas and column contracts shared by training and serving."""

from __future__ import annotations

from pyspark.sql import types as T

# The 75 columns of the player-per-match feed, in delivered order, then the
# arrival time the loader stamps on each row.
_FEED_COLUMNS = [
    ("player_id", T.LongType()), ("match_id", T.LongType()), ("match_date", T.StringType()),
    ("player_name", T.StringType()), ("nationality", T.StringType()), ("club_name", T.StringType()),
    ("position", T.StringType()), ("preferred_foot", T.StringType()), ("team", T.StringType()),
    ("opponent_team", T.StringType()), ("stadium", T.StringType()), ("city", T.StringType()),
    ("tournament_stage", T.StringType()), ("match_result", T.StringType()), ("age", T.LongType()),
    ("jersey_number", T.LongType()), ("height_cm", T.LongType()), ("weight_kg", T.LongType()),
    ("market_value_eur", T.DoubleType()), ("goals_team", T.LongType()), ("goals_opponent", T.LongType()),
    ("minutes_played", T.LongType()), ("goals", T.LongType()), ("assists", T.LongType()),
    ("shots", T.LongType()), ("shots_on_target", T.LongType()), ("dribbles_attempted", T.LongType()),
    ("successful_dribbles", T.LongType()), ("crosses", T.LongType()), ("successful_crosses", T.LongType()),
    ("key_passes", T.LongType()), ("successful_passes", T.LongType()), ("total_passes", T.LongType()),
    ("expected_goals_xg", T.DoubleType()), ("expected_assists_xa", T.DoubleType()),
    ("pass_accuracy", T.DoubleType()), ("save_percentage", T.DoubleType()), ("tackles", T.LongType()),
    ("interceptions", T.LongType()), ("clearances", T.LongType()), ("blocks", T.LongType()),
    ("aerial_duels_won", T.LongType()), ("aerial_duels_lost", T.LongType()), ("recoveries", T.LongType()),
    ("defensive_actions", T.LongType()), ("fouls_committed", T.LongType()), ("fouls_suffered", T.LongType()),
    ("yellow_cards", T.LongType()), ("red_cards", T.LongType()), ("offsides", T.LongType()),
    ("saves", T.LongType()), ("punches", T.LongType()), ("clean_sheet", T.LongType()),
    ("goals_conceded", T.LongType()), ("penalty_saves", T.LongType()), ("accelerations", T.LongType()),
    ("decelerations", T.LongType()), ("distance_covered_km", T.DoubleType()),
    ("sprint_distance_km", T.DoubleType()), ("top_speed_kmh", T.DoubleType()),
    ("stamina_score", T.DoubleType()), ("player_rating", T.DoubleType()),
    ("performance_score", T.DoubleType()), ("offensive_contribution", T.DoubleType()),
    ("defensive_contribution", T.DoubleType()), ("possession_impact", T.DoubleType()),
    ("pressure_resistance", T.DoubleType()), ("creativity_score", T.DoubleType()),
    ("consistency_score", T.DoubleType()), ("clutch_performance_score", T.DoubleType()),
    ("total_goals_tournament", T.LongType()), ("total_assists_tournament", T.LongType()),
    ("total_minutes_tournament", T.LongType()), ("player_of_match_awards", T.LongType()),
    ("tournament_rating", T.DoubleType()),
]

BRONZE_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in _FEED_COLUMNS]
    + [T.StructField("ingested_at", T.TimestampType(), True)]
)
BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]

# Columns added by the silver layer, in the order they are added.
SILVER_ADDED = [
    "scored_goal", "team_won", "team_draw", "team_lost", "goal_difference",
    "goal_per_shot", "assist_per_key_pass", "high_value_player",
]

# Columns added by the gold layer, in the order they are added.
GOLD_ADDED = [
    "player_games_played", "player_total_goals", "player_total_assists", "player_avg_rating",
    "player_avg_minutes", "player_goals_per_game", "team_total_wins", "team_total_goals",
    "team_games_played", "team_win_rate", "player_recent_goals", "player_recent_avg_rating",
    "player_goals_vs_opponent", "position_avg_goals", "position_avg_assists",
    "position_avg_rating", "goals_vs_position_avg", "rating_vs_position_avg",
]

SILVER_COLUMNS = BRONZE_COLUMNS + SILVER_ADDED
GOLD_COLUMNS = SILVER_COLUMNS + GOLD_ADDED

# Gold columns that never enter the player-row models: identifiers, text
# context, labels and the feed's season totals.
PLAYER_FEATURE_EXCLUDED = [
    "ingested_at", "player_id", "match_id", "match_date", "player_name", "nationality",
    "club_name", "team", "opponent_team", "stadium", "city", "tournament_stage",
    "match_result", "goals", "scored_goal", "team_won", "team_draw", "team_lost",
    "total_goals_tournament", "total_assists_tournament", "total_minutes_tournament",
    "player_of_match_awards", "tournament_rating",
]
PLAYER_FEATURES = [c for c in GOLD_COLUMNS if c not in PLAYER_FEATURE_EXCLUDED]
PLAYER_CATEGORICAL = ["position", "preferred_foot"]
PLAYER_LABELS = ["scored_goal", "team_won"]

# The 26 pre-match features, in the order models expect them.
MATCH_FEATURES = [
    "elo_a", "elo_b", "elo_diff",
    "form5_ppg_a", "form5_ppg_b", "form5_ppg_diff",
    "form5_gf_diff", "form5_ga_diff", "form5_xg_diff", "form5_rating_diff", "form5_shots_diff",
    "winrate_a", "winrate_b", "winrate_diff",
    "rest_days_a", "rest_days_b", "rest_diff",
    "matches_played_a", "matches_played_b", "h2h_matches",
    "h2h_winrate_a", "h2h_gd_a",
    "squad_value_diff", "squad_age_diff", "squad_height_diff",
    "stage_knockout",
]
MATCH_FEATURE_LONGS = {"matches_played_a", "matches_played_b", "h2h_matches", "stage_knockout"}
MATCH_FEATURE_SCHEMA = T.StructType([
    T.StructField(name, T.LongType() if name in MATCH_FEATURE_LONGS else T.DoubleType(), True)
    for name in MATCH_FEATURES
])

# Current state of one team, as published for serving.
TEAM_STATE_COLUMNS = [
    "team", "elo", "matches_played", "winrate", "form5_ppg", "form5_gf", "form5_ga",
    "form5_xg", "form5_rating", "form5_shots", "squad_value", "squad_age", "squad_height",
    "last_match_date", "wins",
]
H2H_STATE_COLUMNS = ["team_1", "team_2", "matches", "wins_1", "wins_2", "draws", "gd_1"]
FORM_MEASURES = ["ppg", "gf", "ga", "xg", "rating", "shots"]

# Outcome classes of a match seen from side A.
OUTCOME_A_WINS, OUTCOME_DRAW, OUTCOME_B_WINS = 0, 1, 2
