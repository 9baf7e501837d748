"""From raw documents to token ids: filter, deduplicate, clean, mix and encode a training corpus.

Each stage takes a session, the documents that the stage before left, and the folder
with the tables, and returns a DataFrame. All but the last return the columns of
``documents``. ``run`` applies them in order; each result is written and read back, so
a lost executor costs one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from matchlens.llm import bpe, jobs, labelled, mixing, near_duplicates, quality, secrets
from matchlens.llm.common import small_side, stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    learn = labelled.id_remainder(F.col("doc_id"), 5) != 0
    model = quality.fit_quality(labelled.labelled_sample(docs, labels, "quality", learn, jobs.SAMPLE_ROWS))
    return quality.score_quality(docs, model, "_quality").where(F.col("_quality") >= jobs.THRESHOLD).drop("_quality")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each near-duplicate group."""
    copies = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(small_side(stored(copies, "copies")), "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords by a mask."""
    model = secrets.fit_secret_filter(secrets.label_findings(secrets.find_candidates(docs)))
    return secrets.redact_secrets(docs, secrets.scan_secrets(docs, model))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("_row"))
    return mixing.repeat_copies(mixing.mix_sources(rows)).select("_row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and whether decoding them gives the text back."""
    vocabulary = bpe.load_vocabulary(jobs.tokenizer_file())
    encoded = bpe.encode_checked(docs.select("doc_id", "source", "text"), vocabulary)
    return encoded.select("doc_id", "source", "ids", F.size("ids").alias("n_tokens"), "reversible")


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
