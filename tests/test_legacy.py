"""Team features stay within the range of the players they are averaged over."""

from pyspark.sql import functions as F

from matchlens.plans import jobs
from matchlens.schemas import PLAYER_FEATURES


def test_team_features_lie_within_the_players_range(spark, data_root):
    folder = f"{data_root}/sf0.001"
    teams = jobs.legacy_team_features(spark, folder).toPandas().set_index("team")
    assert list(teams.columns) == PLAYER_FEATURES and len(teams) > 1
    matrix = jobs.player_feature_matrix(spark, folder).where("label = 'team_won'")
    ends = matrix.select(F.posexplode("features")).groupBy("pos").agg(F.min("col").alias("low"), F.max("col").alias("high")).collect()
    for r in ends:
        values = teams[PLAYER_FEATURES[r.pos]]
        assert (values >= r.low - 1e-9 * abs(r.low) - 1e-9).all() and (values <= r.high + 1e-9 * abs(r.high) + 1e-9).all()
    assert teams["goal_difference"].nunique() > 1
