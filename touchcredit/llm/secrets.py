"""Find secrets in texts: by pattern, and by how random a string looks.

Patterns find assigned passwords and tokens, access key ids and long hexadecimal strings.
Beyond those, two Markov models of characters, one of random strings and one of ordinary
identifiers, are trained from labelled samples: the values that the patterns find, and
long plain words of the same texts. A string is a secret too if the log-likelihood ratio
of the models is high. All of it runs as built-in column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of base spans in order, with pattern, the group that holds the secret, and its least length.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: Cheap tests that a text must pass before its pattern is applied.
_HINTS = {"assign": r"[:=]", "access": "AKIA", "hex": r"[0-9a-f]{32}"}
#: Strings that the models judge, and the kind of the spans they add.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
RANDOM = "random"
#: Log-likelihood ratio from which a string counts as random.
LEAST_RATIO = 12.0
#: Documents, drawn by a hash, from which the labelled samples are taken at most.
SAMPLE_DOCUMENTS = 20_000
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z_-]{10,}(?![A-Za-z0-9+/_=-])"
_CODES = 128
_BLOCK = 256
SPAN = "array<struct<start:long,kind_no:int,end:long,kind:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once, however often it occurs and in whatever lambda."""
    return F.transform(F.array(value), use)[0]


def _before(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """All earlier elements merged (from zero) for each element, in time far below the square of their number."""
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), merge)

    def by_block(held: Column) -> Column:
        count = F.floor((F.size(held) - 1) / _BLOCK).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), F.greatest(count, F.lit(0))), lambda b: total(F.slice(held, 1, b * _BLOCK)))
        return _let(blocks, lambda done: F.transform(held, lambda _, i: merge(
            done[F.floor(i / _BLOCK).cast("int")], total(F.slice(held, F.floor(i / _BLOCK).cast("int") * _BLOCK + 1, i % _BLOCK)))))

    return _let(values, by_block)


def _matches(text: Column, pattern: str, group: int, hint: str) -> Column:
    """Start, end and text of the wanted group of every match, leftmost first; offsets count code points."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap).cast("long"))
    whole = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.length(m).cast("long"))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    def place(size: Column, gap: Column) -> Column:
        steps = _before(F.zip_with(size, F.slice(gap, 1, F.size(size)), lambda s, g: s + g), lambda a, x: a + x)
        starts = F.zip_with(steps, F.slice(gap, 1, F.size(size)), lambda b, g: b + g)
        spans = F.zip_with(starts, size, lambda start, s: F.struct(start.alias("start"), (start + s).alias("end")))
        return F.zip_with(spans, value, lambda p, v: F.struct(p["start"].alias("start"), p["end"].alias("end"), v.alias("value")))

    found = _let(whole, lambda size: _let(gaps, lambda gap: place(size, gap)))
    empty = F.array().cast("array<struct<start:long,end:long,value:string>>")
    return F.when(text.rlike(hint) & text.rlike(pattern), found).otherwise(empty)


def _base(text: Column, kind: str) -> Column:
    pattern, group, least = PATTERNS[kind]
    return F.filter(_matches(text, pattern, group, _HINTS[kind]), lambda m: F.length(m["value"]) >= least)


def _pairs(strings: Column) -> Column:
    """Codes of all pairs of neighbouring ASCII characters in the strings."""
    return F.flatten(F.transform(strings, lambda s: F.transform(
        F.sequence(F.lit(1), F.length(s) - 1), lambda i: F.ascii(F.substr(s, i, F.lit(1))) * _CODES + F.ascii(F.substr(s, i + 1, F.lit(1))))))


def train(documents: DataFrame) -> Column:
    """Log-likelihood ratio of each character pair, random against ordinary, as an array literal.

    Both models start from equal counts for all characters that a candidate may hold, so a
    table without secrets or words still gives a usable, if vague, pair of models.
    """
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, documents.count()))
    text = F.col("text").cast("string")
    sample = documents.where(F.xxhash64("text") / F.lit(2.0**64) + 0.5 < share)
    secret = F.flatten(F.array(*[F.transform(_base(text, kind), lambda m: m["value"]) for kind in PATTERNS]))
    plain = F.regexp_extract_all(text, F.lit(ORDINARY), F.lit(0))
    labelled = [sample.select(F.explode(_pairs(strings)).alias("pair"), F.lit(label).alias("label")) for label, strings in enumerate((plain, secret))]
    counts = labelled[0].unionAll(labelled[1]).groupBy("label", "pair").count().collect()
    letters = [c for c in range(_CODES) if chr(c).isalnum() or chr(c) in "+/_=-"]
    number = {label: {a * _CODES + b: 0.5 for a in letters for b in letters} for label in (0, 1)}
    for row in counts:
        if row["pair"] in number[row["label"]]:
            number[row["label"]][row["pair"]] += row["count"]
    ratio = [0.0] * (_CODES * _CODES)
    for a in letters:
        total = [sum(number[label][a * _CODES + b] for b in letters) for label in (0, 1)]
        for b in letters:
            pair = a * _CODES + b
            ratio[pair] = math.log(number[1][pair] / total[1]) - math.log(number[0][pair] / total[0])
    return F.split(F.lit(",".join(f"{x:.4g}" for x in ratio)), ",").cast("array<double>")


def secret_spans(text: Column, ratios: Column) -> Column:
    """All secrets of a text as an array of (start, kind_no, end, kind), by start and kind."""
    text = text.cast("string")
    def marked(found: Column, number: int, kind: str) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(number).alias("kind_no"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    base = [marked(_base(text, kind), number, kind) for number, kind in enumerate(PATTERNS)]
    ratio = lambda s: F.aggregate(_pairs(F.array(s)), F.lit(0.0), lambda a, pair: a + ratios[pair])
    random = F.filter(_matches(text, CANDIDATE, 0, CANDIDATE), lambda m: ratio(m["value"]) >= LEAST_RATIO)
    return F.coalesce(F.array_sort(F.concat(*base, marked(random, len(PATTERNS), RANDOM))), F.array()).cast(SPAN)


def find_secrets(documents: DataFrame) -> DataFrame:
    """doc_id and spans (array of start, kind_no, end, kind) of every document's whole text.

    Offsets count code points, the end is exclusive. Spans of kind ``random`` may lie over
    base spans. NULL and empty texts have no spans; repeated rows are searched each.
    """
    return documents.select("doc_id", secret_spans(F.col("text"), train(documents)).alias("spans"))


def redact_secrets(documents: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """The documents with every secret replaced, overlapping ones by one placeholder; n_chars follows where present."""
    text = F.col("text").cast("string")

    def replace(spans: Column) -> Column:
        reach = _before(F.transform(spans, lambda s: s["end"]), lambda a, x: F.greatest(a, x))
        pieces = F.zip_with(spans, reach, lambda s, done: F.when(s["start"] >= done, F.concat(
            F.substr(text, (done + 1).cast("int"), (s["start"] - done).cast("int")), F.lit(placeholder))).otherwise(""))
        last = F.array_max(F.transform(spans, lambda s: s["end"]))
        return F.when(F.size(spans) > 0, F.concat(F.array_join(pieces, ""), F.substr(text, (last + 1).cast("int"), F.length(text)))).otherwise(text)

    clean = documents.withColumn("text", _let(secret_spans(text, train(documents)), replace))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else clean


def document_secrets(spark: SparkSession, location: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != RANDOM)
    return find_secrets(spark.read.parquet(f"{location}/documents.parquet")).select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
