"""A named table by match year: deliveries rewrite only the years they change."""

import datetime as dt
import uuid

from matchlens.plans.partitions import NO_YEAR, merge_batch
from matchlens.schemas import BRONZE_SCHEMA
from matchlens.session import shared_dir


def test_only_changed_years_are_rewritten(spark):
    shared_dir(spark)
    name = f"bronze.test_{uuid.uuid4().hex[:8]}"
    base = dict.fromkeys(BRONZE_SCHEMA.names)

    def rows(*deliveries):
        keys = ("player_id", "match_id", "match_date", "ingested_at", "goals")
        return spark.createDataFrame([tuple({**base, **dict(zip(keys, d))}.values()) for d in deliveries], BRONZE_SCHEMA)

    def held():
        return {(r.player_id, r.match_year, r.goals, r.last_batch) for r in spark.table(name).collect()}

    files = lambda year: {f for f in spark.sql(f"SELECT DISTINCT _metadata.file_path f FROM {name} WHERE match_year = {year}").toPandas()["f"]}
    day = lambda d: dt.datetime(2021, 1, d)
    first = rows((1, 1, "2019-05-01", day(1), 0), (2, 2, "2020-05-01", day(1), 0), (3, 3, "no date", day(1), 0), (2, 2, "2020-05-01", day(2), 5))
    assert merge_batch(spark, name, first, 1) == [NO_YEAR, 2019, 2020]
    assert held() == {(1, 2019, 0, 1), (2, 2020, 5, 1), (3, NO_YEAR, 0, 1)}
    untouched = files(2019)
    # A late first delivery loses, a correction moves a row from no year to 2020, a new row joins it.
    second = rows((1, 1, "2019-05-01", dt.datetime(2020, 1, 1), 9), (3, 3, "2020-06-01", day(3), 1), (4, 4, "2020-07-01", day(3), 2))
    assert merge_batch(spark, name, second, 2) == [NO_YEAR, 2020]
    assert held() == {(1, 2019, 0, 1), (2, 2020, 5, 2), (3, 2020, 1, 2), (4, 2020, 2, 2)}
    assert files(2019) == untouched
    assert merge_batch(spark, name, second, 3) == [] and merge_batch(spark, name, first, 3) == []
    # The last row of 2019 moves on, so that year is left empty.
    assert merge_batch(spark, name, rows((1, 1, "2021-05-01", day(4), 1)), 4) == [2019, 2021]
    assert {(r[0], r[1]) for r in held()} == {(1, 2021), (2, 2020), (3, 2020), (4, 2020)}
