"""State on past dates against computing each date from the rows known by then."""

import datetime as dt

import pytest
from matchlens.operators.matches import team_match_rollup, valid_matches
from matchlens.operators.refine import silver_refine
from matchlens.operators.state import team_state_current
from matchlens.session import shared_dir
from matchlens.sources.tables import read_appearances

DATES = [dt.date(2016, 1, 1), dt.date(2016, 1, 20), dt.date(2021, 7, 1), dt.date(2030, 1, 1)]


@pytest.fixture(scope="module")
def silver(spark, sf001):
    shared_dir(spark)
    return silver_refine(read_appearances(spark, f"{sf001}/appearances.parquet")).cache()


def test_history_is_never_broadcast(silver):
    matches = valid_matches(team_match_rollup(silver)).checkpoint()
    plan = team_state_current(matches)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
