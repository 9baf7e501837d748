"""Reference SQL for the queries whose result SQL can state exactly.

Each statement runs over the delivered tables registered as views under
their own names (appearances, forecasts, fixtures, player_queries) and is
used by the test suite to check the Spark jobs.
"""

from matchlens.sql.evaluation import EVALUATION_SQL
from matchlens.sql.matches import MATCH_SQL


__all__ = ["EVALUATION_SQL", "MATCH_SQL", "oracle_queries"]


def oracle_queries() -> dict[str, str]:
    return {**EVALUATION_SQL, **MATCH_SQL}
