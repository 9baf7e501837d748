"""Current appearances in a named table by match year, of which a delivery rewrites only the years it changes."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.functions import strict_date
from matchlens.operators.refine import latest_deliveries
from matchlens.plans import layers
from matchlens.schemas import BRONZE_SCHEMA
from matchlens.sources.tables import ensure_namespaces, table_folder

KEY = ["player_id", "match_id"]
#: The ``match_year`` of rows without a valid date.
NO_YEAR = -1
#: Files into which each year is written, at most.
FILES_PER_YEAR = 16


def open_table(spark: SparkSession, name: str) -> DataFrame:
    """The named table, created empty in its namespace if it is not there.

    Its files lie in the shared folder, so a session whose catalog forgets tables finds them again.
    """
    ensure_namespaces(spark)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in BRONZE_SCHEMA)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}, last_batch int, match_year int) USING parquet "
              f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (match_year) LOCATION '{table_folder(spark, 'named/' + name)}'")
    return spark.table(name)


def merge_batch(spark: SparkSession, name: str, rows: DataFrame, batch: int) -> list[int]:
    """Merge delivered rows into the named table and return the match years that were rewritten.

    A row counts if its player and match are new, or if it arrived later than the row held
    so far. A correction can move a row to another year, which rewrites both. Rows that
    are already known change nothing. ``last_batch`` names the batch that last changed a year.
    """
    current = open_table(spark, name)
    held = current.select(*KEY, F.col("ingested_at").alias("_held_at"), F.col("match_year").alias("_held_year"))
    newer = F.col("_held_at").isNull() | (F.col("ingested_at") > F.col("_held_at"))
    changes = (latest_deliveries(rows).withColumn("match_year", F.coalesce(F.year(strict_date("match_date")), F.lit(NO_YEAR)))
               .join(held, KEY, "left").where(newer).checkpoint())
    both = F.array("match_year", F.coalesce("_held_year", "match_year"))
    years = [r[0] for r in changes.select(F.explode(both)).distinct().collect()]
    if not years:
        return []
    kept = current.where(F.col("match_year").isin(years)).join(changes.select(*KEY), KEY, "left_anti").select(*BRONZE_SCHEMA.names, "match_year")
    content = kept.unionByName(changes.select(*BRONZE_SCHEMA.names, "match_year")).checkpoint()
    (content.select(*BRONZE_SCHEMA.names, F.lit(batch).alias("last_batch"), "match_year").repartition("match_year", F.pmod(F.xxhash64("match_id"), F.lit(FILES_PER_YEAR)))
     .write.insertInto(name, overwrite=True))
    # A year that lost its last row has nothing to be replaced with, so it is emptied by name.
    for year in set(years) - {r[0] for r in content.select("match_year").distinct().collect()}:
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (match_year = {year}) SELECT * FROM {{nothing}}",
                  nothing=spark.createDataFrame([], BRONZE_SCHEMA).withColumn("last_batch", F.lit(batch)))
    return sorted(years)


def appearance_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all deliveries by year of arrival, then query the table by its name."""
    name = "bronze.appearances_" + hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    rows, arrived = layers.bronze(spark, data_dir), F.year("ingested_at")
    for year in sorted(r[0] for r in rows.select(arrived).distinct().collect()):
        merge_batch(spark, name, rows.where(arrived == year), year)
    open_table(spark, name)
    return spark.sql(f"SELECT nullif(match_year, {NO_YEAR}) AS match_year, count(*) AS n_rows, count(DISTINCT match_id) AS n_matches, max(ingested_at) AS last_ingested_at, "
                     f"max(last_batch) AS last_batch FROM {name} GROUP BY {name}.match_year")
