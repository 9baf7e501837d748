"""Find secrets in text: candidate tokens, then a random forest that removes false positives.

Patterns find what may be a key, token or password. What they cannot tell is whether
a long token is a secret or a checksum, a path or a card number. A forest decides that
from the token's length, how its characters follow each other, how much of it reads as
words, whether it lies in a path, and which words stand beside it. Everything runs as
DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from matchlens.llm.common import small_side, stored

#: Key characters: 12 or more in a row, with a digit among them.
TOKEN = r"(?<![A-Za-z0-9_/+.@-])(?=[A-Za-z_/+.-]*+[0-9])[A-Za-z0-9_/+.-]{12,}+={0,2}"
_FORMATS = (r"(?:AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36}|xox[abp]-[0-9A-Za-z-]{10,}|sk_live_[0-9A-Za-z]{16,}"
            r"|AIza[0-9A-Za-z_-]{35})")
#: Formats that alone prove a secret: cloud, code-host, chat, payment and map-service keys.
PROVEN = f"^{_FORMATS}$"
PROVEN_INSIDE = f"(?<![A-Za-z0-9]){_FORMATS}(?![A-Za-z0-9])"
#: Words that announce a secret's value, and the sign between the two.
_NAME = r"(?i:pass(?:word|wd)?|secret|token|api[_-]?key|access[_-]?key|credential)(?i:s?)[\"']?"
_SIGN = r"[:=]{1,2}+>?+"
ANNOUNCED = rf"{_NAME}\s*{_SIGN}\s*[\"']?$"
#: A value up to its closing quote. Without quotes it ends before a blank or the next ``&name=``; ``CLOSING`` signs at its end are not part of it.
_VALUE = (r"[\"']?((?<=\")[^\"]+|(?<=')[^']+|(?<![\"'])(?![\"'])[^\s&;,]++(?:[&;,]++(?![\w.\"'-]*[:=])[^\s&;,]++)*+)")
CLOSING = r"[&;,.)\]}>\"'`]+$"
ANNOUNCED_VALUE = rf"{_NAME}{_SIGN}{_VALUE}"
FIRST_VALUE = rf"^(?:{_SIGN})?+{_VALUE}"
#: An announced value in quotes that holds blanks, and the words of a text where such a value is part of one word.
PHRASE = rf"{_NAME}\s{{0,9}}{_SIGN}\s{{0,9}}(?:\"[^\"\s]*[^\S\n][^\"\n]*\"|'[^'\s]*[^\S\n][^'\n]*')"
WORDS = "(?:" + "|".join(rf"{q}(?<={_NAME}\s{{0,9}}{_SIGN}\s{{0,9}}{q})[^{q}\n]*+{q}" for q in "\"'") + r"|\S)++"
#: Letter groups that are frequent in words, host names and paths, but rare in random text.
DICTIONARY = r"(?i)(tion|ing|the|and|ent|er|re|an|in|on|es|com|www|http|org|net|html|index|page)"
#: Program text and placeholders where a value could stand: calls, variables, ``<your token>``, ``null``.
CODE = r"^[A-Za-z_.]+[(\[]|^[$%]?[{<(\[]|^(?i:null|none|true|false|undefined|string|str|x+|[*]+)$"
FEATURES = ["length", "letter_to_digit", "digit_to_letter", "case_changes", "upper_share", "digit_share", "hex_share",
            "word_share", "path_parts", "dots", "signs", "code", "prose", "announced", "quoted"]
MASK = "[SECRET]"
#: Labelled findings that the forest is trained on, at most.
TRAINING_ROWS = 20_000


def find_candidates(docs: DataFrame) -> DataFrame:
    """Candidate tokens of whole texts: ``doc_id``, ``word`` (its position), ``token``, ``before``, ``after``.

    Candidates are long runs of key characters, every proven format, and any announced
    value, however short and whatever its characters. An announced value in quotes
    counts as one word. ``before`` holds the two words before the token's and what
    precedes it in its own word; ``after`` the rest of the word and the next one. Null
    and empty texts have none.
    """
    inside = f"{TOKEN}|{PROVEN_INSIDE}|{_NAME}{_SIGN}"
    word = lambda i: F.when(i > 0, F.try_element_at("_words", i))
    follows = lambda i: F.coalesce(word(i - 1).rlike(f"(?:{_SIGN}|{_NAME})[\"']?$"), F.lit(False))
    may_be = lambda i: F.element_at("_words", i).rlike(inside) | follows(i)
    # As in a split text, an empty word stands before leading blanks.
    phrased = F.concat(F.when(F.col("text").rlike(r"^\s"), F.array(F.lit(""))).otherwise(F.array()), F.regexp_extract_all("text", F.lit(WORDS), F.lit(0)))
    words = F.when(F.col("text").rlike(PHRASE), phrased).otherwise(F.split("text", r"\s+"))
    at = (docs.where(F.col("text").rlike(rf"{TOKEN}|{PROVEN_INSIDE}|{_NAME}\s*{_SIGN}")).select("doc_id", words.alias("_words"))
          .select("doc_id", "_words", F.explode(F.filter(F.sequence(F.lit(1), F.size("_words")), may_be)).alias("word"))
          .select("doc_id", "word", F.element_at("_words", F.col("word")).alias("_own"),
                  F.concat_ws(" ", word(F.col("word") - 2), word(F.col("word") - 1), F.lit("")).alias("_left"),
                  word(F.col("word") + 1).alias("_right")))
    # A hit ends with its token, so that a short token's place in the word is certain.
    hits = lambda pattern, group: F.regexp_extract_all("_own", F.lit(pattern), F.lit(group))
    place = lambda hit, token: F.struct((F.position(hit, F.col("_own")) + F.length(hit) - F.length(token)).alias("at"), token.alias("token"))
    quoted = lambda hit, token: F.substring(hit, F.length(hit) - F.length(token), F.lit(1)).rlike("[\"']")
    value = lambda hit, token: F.struct(place(hit, token)["at"].alias("at"), F.when(quoted(hit, token), token)
                                        .otherwise(F.regexp_replace(token, CLOSING, "")).alias("token"))
    first = F.concat("_left", F.regexp_extract("_own", f"^(?:{_SIGN})?[\"']?", 0)).rlike(ANNOUNCED)
    found = F.array_distinct(F.concat(
        *[F.transform(hits(pattern, 0), lambda t: place(t, t)) for pattern in (TOKEN, PROVEN_INSIDE)],
        F.zip_with(hits(ANNOUNCED_VALUE, 0), hits(ANNOUNCED_VALUE, 1), value),
        F.when(first, F.zip_with(hits(FIRST_VALUE, 0), hits(FIRST_VALUE, 1), value)).otherwise(F.array())))
    return at.select("*", F.inline(found)).where("token != ''").select(
        "doc_id", "word", "token", F.concat("_left", F.expr("substring(_own, 1, at - 1)")).alias("before"),
        F.concat_ws(" ", F.expr("substring(_own, at + length(token))"), "_right").alias("after"))


def _share(token: Column, pattern: str) -> Column:
    """Share of the characters that the pattern covers."""
    return 1 - F.length(F.regexp_replace(token, pattern, "")) / F.length(token)


def _is_prose() -> Column:
    """Whether a token is a short plain word without quotes, as in "password: required"."""
    return F.col("token").rlike(r"^[A-Za-z]?[a-z]{0,10}$") & F.col("before").rlike(r"\s$")


def add_features(candidates: DataFrame) -> DataFrame:
    """The numbers that the forest sees of each candidate."""
    t = F.col("token")
    pairs = lambda pattern: F.regexp_count(t, F.lit(pattern)) / F.length(t)
    return candidates.withColumns({
        "length": F.least(F.length(t), F.lit(200)).cast("double"),
        "letter_to_digit": pairs("[A-Za-z](?=[0-9])"), "digit_to_letter": pairs("[0-9](?=[A-Za-z])"),
        "case_changes": pairs("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "upper_share": _share(t, "[A-Z]"), "digit_share": _share(t, "[0-9]"), "hex_share": _share(t, "[0-9a-f]"),
        "word_share": _share(t, DICTIONARY), "path_parts": F.regexp_count(t, F.lit("/")).cast("double"),
        "dots": F.regexp_count(t, F.lit("[.]")).cast("double"),
        "signs": _share(t, r"[^A-Za-z0-9_/+.=\s-]"), "code": t.rlike(CODE).cast("double"),
        "prose": _is_prose().cast("double"),
        "announced": F.col("before").rlike(ANNOUNCED).cast("double"),
        "quoted": F.col("before").rlike("[\"']$").cast("double"),
    })


def label_findings(candidates: DataFrame) -> DataFrame:
    """Label the findings that need no reviewer, for a first training set.

    True secrets have a proven format, or are announced values that mix letters with
    digits or signs, or that are long and no words. Plain numbers, paths, host names,
    program text and words of a sentence are false. Everything else is left out for
    the forest to judge.
    """
    t, announced = F.col("token"), F.col("before").rlike(ANNOUNCED)
    address, words = t.rlike(r"//|[.][A-Za-z]{2,}|^/"), _share(t, DICTIONARY) > 0.5
    alternating = F.regexp_count(t, F.lit("[0-9](?=[A-Za-z])")) >= 2
    chosen = t.rlike(r"^(?=.*[A-Za-z])(?=.*[^A-Za-z\s_.-]).{6,}$|^[A-Za-z]{16,}$") & ~address & ~words & ~t.rlike(CODE)
    true = t.rlike(PROVEN) | (announced & (alternating | chosen))
    false = t.rlike(r"^[0-9./+-]+$") | address | words | t.rlike(CODE) | _is_prose()
    return candidates.withColumn("label", F.when(true, 1).when(false, 0)).where("label is not null")


def fit_secret_filter(findings: DataFrame, seed: int = 5) -> PipelineModel | None:
    """Train the forest on labelled findings (``token``, ``before``, ``label``), a bounded sample of each kind.

    Returns None if either label is missing.
    """
    known = stored(findings.select("token", "before", "label").distinct(), "labelled")
    # Each task keeps only as many rows as the sample takes, however many findings there are.
    first = lambda label: (known.where(F.col("label") == label).orderBy(F.xxhash64("token", "before"), "token", "before")
                           .limit(TRAINING_ROWS // 2))
    sample = stored(add_features(first(0).unionByName(first(1))), "findings")
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(labelCol="label", numTrees=30, maxDepth=6, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(sample)


def scan_secrets(docs: DataFrame, model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """Secrets in whole texts: ``doc_id``, ``word``, ``token``, ``score``.

    A proven format always counts. Without a model, so do the findings that need no
    reviewer. Repeated rows give repeated findings.
    """
    found = find_candidates(docs)
    if model is None:
        return label_findings(found).where("label = 1").select("doc_id", "word", "token", F.lit(1.0).alias("score"))
    score = F.when(F.col("token").rlike(PROVEN), 1.0).otherwise(vector_to_array("probability")[1])
    judged = model.transform(add_features(found)).withColumn("score", score)
    return judged.where(F.col("score") >= threshold).select("doc_id", "word", "token", "score")


def redact_secrets(docs: DataFrame, secrets: DataFrame) -> DataFrame:
    """Replace every found token in its document's text by a mask; other documents stay as they are.

    A token inside a longer word is no secret: the password "art" leaves "start" alone.
    """
    literal = lambda token: F.concat(F.lit(r"\Q"), F.replace(token, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    listed = F.sort_array(F.collect_set(F.struct(F.length("token").alias("n"), "token")), asc=False)
    any_of = F.array_join(F.transform(listed, lambda s: literal(s["token"])), "|")
    listed = secrets.groupBy(F.col("doc_id").alias("_secret_doc")).agg(
        F.concat(F.lit("(?<![A-Za-z0-9])(?:"), any_of, F.lit(")(?![A-Za-z0-9])")).alias("_secrets"))
    listed = small_side(stored(listed, "secrets"))
    clean = F.regexp_replace("text", F.col("_secrets"), F.lit(MASK))
    return (docs.join(listed, F.col("doc_id").eqNullSafe(F.col("_secret_doc")), "left")
            .withColumn("text", F.when(F.col("_secrets").isNotNull(), clean).otherwise(F.col("text")))
            .drop("_secret_doc", "_secrets"))
