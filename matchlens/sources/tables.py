"""Scans, sinks and namespaces.

The delivered appearance files are read with a declared schema; a file whose
columns do not fit it fails the read instead of silently changing types.
Layer and state tables are Parquet in fixed folders. Each write adds a version,
and readers take the latest finished one.
"""

from __future__ import annotations

import csv
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchlens.schemas import BRONZE_SCHEMA
from matchlens.session import shared_dir

#: Delivered files whose header or footer is read at the same time.
FILES_AT_ONCE = 16
LAYER_NAMESPACES = ("bronze", "silver", "gold", "monitoring")


def table_path(data_dir: str, name: str) -> str:
    """Path of a delivered table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if declared == found:
        return True
    timestamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(found, timestamps) and isinstance(declared, timestamps)


def check_schema(found: T.StructType, declared: T.StructType) -> None:
    """Raise when a declared column is missing or has another type."""
    present = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in present:
            problems.append(f"missing column {field.name}")
        elif not _compatible(present[field.name], field.dataType):
            problems.append(f"{field.name}: expected {field.dataType.simpleString()}, "
                            f"found {present[field.name].simpleString()}")
    if problems:
        raise ValueError("delivered files do not fit the declared schema: " + "; ".join(problems))


def _delivered_files(files: DataFrame) -> list:
    """The files behind a table, as paths of the file system they lie in."""
    jvm = files.sparkSession.sparkContext._jvm
    return [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)) for f in files.inputFiles()]


def _by_layout(paths: list, layout) -> dict[str, list[str]]:
    """Group files by what ``layout`` reads from the start or end of each, many at a time."""
    with ThreadPoolExecutor(FILES_AT_ONCE) as pool:
        found = list(pool.map(layout, paths))
    groups: dict[str, list[str]] = {}
    for path, key in zip(paths, found):
        groups.setdefault(key, []).append(path.toString())
    return groups


def _check_parquet(spark: SparkSession, path: str) -> None:
    """Compare every file's columns with the declared ones; only footers are read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def columns(file) -> str:
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(file, conf))
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    for files in _by_layout(_delivered_files(spark.read.schema(BRONZE_SCHEMA).parquet(path)), columns).values():
        check_schema(spark.read.parquet(files[0]).schema, BRONZE_SCHEMA)


def read_csv_deliveries(spark: SparkSession, path: str, schema: T.StructType = BRONZE_SCHEMA) -> DataFrame:
    """Delivered CSV rows in the declared columns, matched by each file's header line.

    Files may order their columns differently. A missing, unknown or repeated column
    fails, and so does a value that does not fit its column's type. An empty field is
    null, a quoted one (``""``) is empty text. Quotes inside quoted text are doubled;
    such text may hold line breaks. Text keeps its white space.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def header(file) -> str:
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(file.getFileSystem(conf).open(file), "UTF-8"))
        try:
            return lines.readLine() or ""
        finally:
            lines.close()

    declared, parts = {f.name: f for f in schema.fields}, []
    # No delivered text can equal this mark, which tells empty text from null.
    empty = f"empty-{uuid.uuid4().hex}"
    for line, files in sorted(_by_layout(_delivered_files(spark.read.text(path)), header).items()):
        names = next(csv.reader([line]), [])
        if sorted(names) != sorted(declared):
            wrong = sorted(set(names) ^ set(declared)) or "repeated columns"
            raise ValueError(f"delivered files do not fit the declared schema: {wrong} in {files[0]}")
        rows = spark.read.csv(files, schema=T.StructType([declared[n] for n in names]), header=True, enforceSchema=False, mode="FAILFAST", multiLine=True,
                              escape='"', emptyValue=empty, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        parts.append(rows.select(*[F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)).alias(f.name)
                                   if isinstance(f.dataType, T.StringType) else f.name for f in schema.fields]))
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


def read_appearances(spark: SparkSession, path: str, fmt: str = "parquet",
                     verify: bool = True) -> DataFrame:
    """Delivered appearance rows with the 76 declared bronze columns, unchanged.

    ``path`` may be a file, a folder or a glob. Every Parquet file's columns are checked
    against the declared schema first; CSV columns are matched by name.
    """
    if fmt == "parquet":
        if verify:
            _check_parquet(spark, path)
        return spark.read.schema(BRONZE_SCHEMA).parquet(path)
    if fmt == "csv":
        return read_csv_deliveries(spark, path)
    raise ValueError(f"unsupported format {fmt}")


def ensure_namespaces(spark: SparkSession, names=LAYER_NAMESPACES) -> list[str]:
    """Create the layer namespaces if absent."""
    for name in names:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{name}`")
    return list(names)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table stored at ``path`` with ``df`` (Parquet)."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def table_folder(spark: SparkSession, name: str) -> str:
    """The fixed folder of a stored table, under the shared folder."""
    return f"{shared_dir(spark)}/tables/{name}"


def finished_versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of a stored table's completely written versions, oldest first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path(folder)):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(path(folder))]
    return sorted(n for n in names if n.startswith("version-") and fs.exists(path(f"{folder}/{n}/_SUCCESS")))


def replace_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the next version of the table in ``folder`` and return it as stored.

    A failed write leaves the version before in force, and jobs that still read
    an older version are not disturbed: old versions stay until you delete them.
    """
    spark = df.sparkSession
    found = finished_versions(spark, folder)
    number = int(found[-1].split("-")[1]) + 1 if found else 1
    path = f"{folder}/version-{number:08d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return scan_table(spark, path)


def current_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """The latest finished version of the table in ``folder``, or None before the first."""
    found = finished_versions(spark, folder)
    return scan_table(spark, f"{folder}/{found[-1]}") if found else None


def publish_together(spark: SparkSession, name: str, paths: dict[str, str]) -> None:
    """Replace what is published under ``name`` by the given parts, all at once.

    The parts are already stored; readers switch from the old list of paths to the new
    one, so that none of them sees parts of two publications.
    """
    replace_table(spark.createDataFrame(sorted(paths.items()), "part string, path string").coalesce(1), table_folder(spark, name))


def published_parts(spark: SparkSession, name: str) -> dict[str, str]:
    """Path of each part that is now published under ``name``; empty before the first publication."""
    parts = current_table(spark, table_folder(spark, name))
    return {r["part"]: r["path"] for r in parts.collect()} if parts is not None else {}


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def shape(df: DataFrame) -> tuple[int, int]:
    """Row and column counts of a table."""
    return df.count(), len(df.columns)
