"""Document fingerprints from prefix polynomial hashes.

A text's prefix array holds, for each position, the polynomial hash of everything
before it. From two entries follows the hash of any span, so span equality costs
O(1) and the longest common extension of two positions a binary search. The
fingerprint joins the hash of the whole text with a sketch: the smallest hash in
each of 64 classes over all spans of a fixed length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, functions as F

#: Hashes are pairs of residues modulo these primes, with one base each.
PRIMES = (2147483647, 2147483629)
BASES = (1000003, 16777619)
SPAN = 8
SLOTS = 64
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)


class PrefixHashes:
    """Prefix arrays of one text under both primes.

    Position i holds the sum of (code point + 1) * base^j over j < i. The difference
    of two entries, divided by the power at its start, is the hash of that span.
    """

    _powers = [np.ones(1, dtype=np.uint64) for _ in PRIMES]
    _inverses = [np.ones(1, dtype=np.uint64) for _ in PRIMES]

    def __init__(self, text: str):
        points = code_points(text) + np.uint64(1)
        self.length = len(points)
        self._extend_powers(self.length)
        self.sums = []
        for k, prime in enumerate(PRIMES):
            terms = points * self._powers[k][: self.length] % np.uint64(prime)
            self.sums.append(np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)]) % np.uint64(prime))

    @classmethod
    def _extend_powers(cls, count: int) -> None:
        """Double the tables of powers until they cover the longest text so far."""
        for k, prime in enumerate(PRIMES):
            for tables, base in ((cls._powers, BASES[k]), (cls._inverses, pow(BASES[k], -1, prime))):
                while len(tables[k]) <= count:
                    step = np.uint64(pow(base, len(tables[k]), prime))
                    tables[k] = np.concatenate([tables[k], tables[k] * step % np.uint64(prime)])

    def spans(self, starts, ends) -> tuple:
        """Hashes of the spans [start, end), equal for equal spans wherever they stand."""
        return tuple((self.sums[k][ends] + np.uint64(prime) - self.sums[k][starts]) % np.uint64(prime)
                     * self._inverses[k][starts] % np.uint64(prime) for k, prime in enumerate(PRIMES))

    def common_extension(self, start: int, other: "PrefixHashes", other_start: int) -> int:
        """Length of the longest common run from the two positions on, by binary search."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans(start, start + middle) == other.spans(other_start, other_start + middle):
                low = middle
            else:
                high = middle - 1
        return low


def fingerprint(hashes: PrefixHashes) -> str:
    """Hex text: 16 digits for the whole text, then 4 for each sketch class.

    Texts shorter than the span length have one span, the text itself. An empty
    text has an all-zero hash and an empty sketch (``ffff`` in each class).
    """
    n = hashes.length
    head = "".join(f"{int(x):08x}" for x in hashes.spans(0, n))
    smallest = np.full(SLOTS, EMPTY, dtype=np.uint64)
    if n:
        width = min(SPAN, n)
        first, second = hashes.spans(np.arange(n - width + 1), np.arange(width, n + 1))
        mixed = (first << np.uint64(31) ^ second) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(32)
        np.minimum.at(smallest, (mixed % np.uint64(SLOTS)).astype(np.int64), mixed // np.uint64(SLOTS))
    # The low bits tell minima apart; their high bits are nearly always zero.
    slots = np.where(smallest == EMPTY, 0xFFFF, smallest % np.uint64(0xFFFF))
    return head + slots.astype(">u2").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Share of sketch classes on which two fingerprints agree, from 0 to 1.

    It estimates the Jaccard similarity of the texts' spans. Classes that are empty
    in both do not count; two fingerprints that are equal throughout give 1.
    """
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x[16:]), dtype=">u2") for x in (one, other))
    used = (a != 0xFFFF) | (b != 0xFFFF)
    return float((a == b)[used].mean()) if used.any() else 0.0


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, shared_start long")


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by (part, guest, id); each is compared with the row after it."""
    held, out = None, {name.split()[0]: [] for name in RESULT.split(", ")}

    def emit(row, following):
        doc_id, text, hashes, own = row
        n = hashes.length
        half = n // 2
        edited = text[: n - half] + following[1][:half]
        after = PrefixHashes(edited)
        changed = fingerprint(after)
        values = (doc_id, n, hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own, changed,
                  likeness(own, changed), likeness(own, following[3]), hashes.common_extension(0, after, 0))
        for column, value in zip(out.values(), values):
            column.append(value)

    part = None
    for batch in batches:
        for p, guest, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if p != part:
                held, part = None, p
            elif held is None:
                continue  # a second guest of the same part
            hashes = PrefixHashes(text)
            row = (doc_id, text, hashes, fingerprint(hashes))
            if held:
                emit(held, row)
            held = None if guest else row
        if out["doc_id"]:
            yield pa.RecordBatch.from_pydict(out, schema=_arrow_schema())
            out.update({k: [] for k in out})


def _arrow_schema() -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in RESULT.split(", "))])


def fingerprint_edits(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Fingerprint every document, the document after it, and a text spliced from both.

    Documents follow each other by descending ``doc_id`` (null last, equal ids by
    text), the last by the first. The spliced text keeps a document's first half and
    continues with as many code points of the next document, if that has so many.
    Null texts count as empty. ``shared_start`` is how far the two texts agree from
    their start on. An empty table gives an empty result; other columns are ignored.

    Each text is shuffled once: documents are cut into ranges of ids, sorted within
    them, and only the first document of a range is also sent to the range before.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions")) * 2
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300)).alias("_place"))
    cuts = rows.approxQuantile("_place", [i / parts for i in range(1, parts)], 0.1 / parts) if parts > 1 else []
    splits = [-float("inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    ranged = Bucketizer(splits=splits, inputCol="_place", outputCol="_part")
    # At most one row per range: the id with which each begins, in descending order.
    tops = {r["_part"]: r["top"] for r in
            ranged.transform(rows.select("_place")).groupBy("_part").agg(F.max("_place").alias("top")).collect()}
    order = sorted(tops, reverse=True)
    hosts = {tops[p]: order[i - 1] for i, p in enumerate(order)}  # the last range hosts the very first document
    if not hosts:
        return spark.createDataFrame([], RESULT)
    visits = F.broadcast(spark.createDataFrame(list(hosts.items()), "_place double, _host double"))
    own = F.struct(F.col("_part").alias("part"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("_host").alias("part"), F.lit(True).alias("guest"))
    placed = (
        ranged.transform(rows).join(visits, "_place", "left")
        .withColumn("_at", F.explode(F.when(F.col("_host").isNull(), F.array(own)).otherwise(F.array(own, visit))))
        .select("_at.part", "_at.guest", "doc_id", "text")
        .repartition(len(splits) - 1, "part")
        .sortWithinPartitions("part", "guest", F.col("doc_id").desc_nulls_last(), "text")
    )
    return placed.mapInArrow(_compare_neighbours, RESULT)
