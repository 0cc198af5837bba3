"""Judge text quality by the perplexity of an n-gram model trained on trusted text.

The model is an interpolated character model of order ``ORDER`` with modified Kneser-Ney
smoothing. Its n-grams are counted over all trusted documents and stay in a distributed
table, which grows with them. Documents are dealt into shards, and the table into buckets by
what precedes the last character. A shard asks each bucket once for all its distinct n-grams,
packed in one value, so a frequent n-gram costs a few bytes per shard, and adds up the
surprise of every document.

A model knows the texts it was trained on too well. Texts are therefore dealt into two
halves, and each text, trusted or not, is judged by the model of the other half. A document
is rejected when its surprise per character exceeds a quantile of the trusted documents in
its language. A short text proves little, so its surprise is drawn towards the typical
value of the language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.llm.exchange import corpus_bytes
from touchcredit.llm.selection import BROADCAST_IDS, with_ids
from touchcredit.llm.words import in_slices, released
from touchcredit.llm.workspace import new_folder, shared_folder

ORDER = 5
#: Share of the trusted documents of a language that its threshold lets pass.
QUANTILE = 0.995
#: Characters of typical text that every document is credited with.
PRIOR_CHARS = 150
#: Languages with fewer trusted documents use the threshold of all languages together.
LEAST_TRUSTED = 100
#: Text bytes of a shard, on average. Larger shards repeat fewer n-grams and take more memory.
SHARD_BYTES = 16 << 20
#: Characters whose n-grams are worked out together.
_SLICE = 1 << 19
#: Counted n-grams that a task holds before it passes them on.
_HELD = 1 << 19
_FACTORS = np.random.default_rng(7).integers(1, 2**63, ORDER, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SMALLEST = 1e-12
#: Multipliers that deal n-grams into buckets, for each character before the last one.
_DEALT = (1_000_003, 998_244_353, 104_729, 15_485_863)
#: Level 3 takes an eighth less space than level 1, for a few seconds a gigabyte.
_ZSTD = pa.Codec("zstd", compression_level=3)


def half_of(text: Column) -> Column:
    """0 or 1, the same for equal texts."""
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def _characters(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Code points of all texts, each after ``ORDER - 1`` line breaks, and the text of every n-gram, in slices."""
    start = "\n" * (ORDER - 1)
    waiting, owners, size = [], [], 0

    def ready() -> tuple[np.ndarray, np.ndarray]:
        # An n-gram that begins in one piece and ends in the next belongs to neither.
        owner = np.full((len(owners), 2), -1)
        owner[:, 0] = owners
        lengths = np.full((len(owners), 2), ORDER - 1)
        lengths[:, 0] = [len(piece) - ORDER + 1 for piece in waiting]
        codes = np.concatenate(waiting)
        return codes, np.repeat(owner.ravel(), lengths.ravel())[:len(codes) - ORDER + 1]

    for i, text in enumerate(texts.to_pylist()):
        if not text:
            continue
        codes = np.frombuffer((start + text.replace("\0", "\ufffd")).encode("utf-32-le"), dtype=np.uint32)
        for at in range(0, len(codes) - ORDER + 1, _SLICE):
            piece = codes[at: at + _SLICE + ORDER - 1]
            waiting.append(piece)
            owners.append(i)
            size += len(piece)
            if size >= _SLICE:
                yield ready()
                waiting, owners, size = [], [], 0
    if waiting:
        yield ready()


def _keys(letters: np.ndarray) -> np.ndarray:
    """Hash of each row of characters; absent ones are 0 and stand in front."""
    return sum((letters[:, k] * _FACTORS[k] for k in range(letters.shape[1])), np.uint64(0))


def _grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct key, and which one stands at each place."""
    which = pc.dictionary_encode(pa.array(keys)).indices.to_numpy()
    return np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1)), which


def _distinct(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the n-grams within texts, the characters of each distinct one, and which one stands at each place."""
    inside = np.flatnonzero(owner >= 0)
    ngrams = np.lib.stride_tricks.sliding_window_view(codes, ORDER)
    first, which = _grouped(_keys(ngrams)[inside])
    return inside, ngrams[inside[first]], which


def count_ngrams(trusted: DataFrame) -> DataFrame:
    """half, ngram and count for all n-grams of order ``ORDER`` in the text column."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {0: [], 1: []}

        def counted(half: int) -> pa.RecordBatch:
            letters = np.concatenate([g for g, _ in held[half]])
            first, which = _grouped(_keys(letters))
            total = np.bincount(which, np.concatenate([n for _, n in held[half]])).astype(np.int64)
            ngrams = np.ascontiguousarray(letters[first]).view(f"<U{ORDER}").ravel()
            held[half] = []
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(ngrams), half, dtype=np.int32)), pa.array(ngrams, pa.string()), pa.array(total)],
                                              ["half", "ngram", "count"])

        for rows in in_slices(batches):
            for half in (0, 1):
                for codes, owner in _characters(rows["text"].filter(pa.array(rows["half"].to_numpy() == half))):
                    _, letters, which = _distinct(codes, owner)
                    held[half].append((letters, np.bincount(which)))
                if sum(len(g) for g, _ in held[half]) > _HELD:
                    yield counted(half)
        yield from (counted(half) for half in (0, 1) if held[half])

    text = F.col("text").cast("string")
    counts = trusted.select(text.alias("text"), half_of(text).alias("half")).mapInArrow(count, "half int, ngram string, count long")
    return counts.groupBy("half", "ngram").agg(F.sum("count").alias("count"))


def _stored(table: DataFrame) -> DataFrame:
    """The same rows, kept as Parquet in the shared folder, which takes a fraction of the space of a checkpoint."""
    folder = new_folder(table.sparkSession)
    table.write.parquet(folder)
    return table.sparkSession.read.parquet(folder)


def smooth(counts: DataFrame) -> DataFrame:
    """The model as a table: half, ngram, own and rest.

    ``own`` is the discounted probability of the last character after the others; ``rest`` is
    the weight that is left, after those others, for the model of the next lower order. What the
    lowest order leaves is spread evenly, over the known characters and one for all others.
    """
    orders = [_stored(counts)]
    for _ in range(ORDER - 1):
        orders.append(orders[-1].groupBy("half", F.expr("substring(ngram, 2)").alias("ngram")).agg(F.count("*").alias("count")))
    shorter = orders[1]
    for lower in orders[2:]:
        shorter = shorter.unionByName(lower)
    seen = orders[0].unionByName(_stored(shorter)).withColumn("order", F.length("ngram"))
    n = [F.greatest(F.lit(1), F.count_if(F.col("count") == k)) for k in (1, 2, 3, 4)]
    found = seen.groupBy("half", "order").agg(*[c.alias(f"n{k}") for k, c in enumerate(n, 1)], F.count("*").alias("known"))
    share = F.expr("n1 / (n1 + 2 * n2)")
    discount = [F.least(F.lit(float(k)), F.greatest(F.lit(0.0), k - (k + 1) * share * F.col(f"n{k + 1}") / F.col(f"n{k}"))) for k in (1, 2, 3)]
    # At most two halves times the orders: a handful of rows.
    found = found.select("half", "order", "known", F.array(*discount).alias("discounts"))
    rows = seen.join(F.broadcast(found), ["half", "order"]).withColumn("discount", F.expr("discounts[int(least(count, 3)) - 1]"))
    rows = rows.withColumn("context", F.expr("substring(ngram, 1, order - 1)"))
    after = Window.partitionBy("half", "context")
    total = F.sum("count").over(after)
    rest = F.sum("discount").over(after) / total / F.when(F.col("order") == 1, F.col("known") + 1).otherwise(1)
    return rows.select("half", "ngram", ((F.col("count") - F.col("discount")) / total).cast("float").alias("own"), rest.cast("float").alias("rest"))


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each shard in a batch as one compressed value, which halves what the texts take on their way."""
    for rows in batches:
        if not rows.num_rows:
            continue
        shard = rows["shard"].to_numpy()
        order = np.argsort(shard, kind="stable")
        values = []
        for places in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
            part = rows.select([c for c in rows.schema.names if c != "shard"]).take(pa.array(places))
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression=_ZSTD)) as stream:
                stream.write_batch(part)
            values.append(sink.getvalue().to_pybytes())
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(shard)), pa.array(values, pa.binary())], ["shard", "rows"])


def unpacked(table: pa.Table) -> pa.Table:
    """The rows that ``packed`` compressed."""
    return pa.concat_tables([pa.ipc.open_stream(value.as_buffer()).read_all() for value in table["rows"]])


def _bucket(ngram: str, buckets: int) -> Column:
    """The bucket of an n-gram, the same for all that differ in the last character only."""
    return F.expr(" + ".join(f"ascii(substring({ngram}, {k - ORDER}, 1)) * {n}L" for k, n in enumerate(_DEALT))) % buckets


def _wanted(table: pa.Table, buckets: int) -> pa.Table:
    """The distinct n-grams in the texts of a shard, with all their endings, packed for each bucket."""
    found = [np.zeros((0, ORDER), dtype=np.uint32)]
    for rows in in_slices(unpacked(table).select(["text"]).to_batches()):
        for codes, owner in _characters(rows["text"]):
            found.append(_distinct(codes, owner)[1])
            if len(found) > 8:
                found = [_once(np.concatenate(found))]
    parts = [_once(np.concatenate(found))]
    for k in range(ORDER - 1):
        ending = parts[-1].copy()
        ending[:, k] = 0
        parts.append(_once(ending))
    letters = np.concatenate(parts)
    bucket = (letters[:, :-1].astype(np.int64) @ np.array(_DEALT)) % buckets
    # Neighbours that share their first characters compress well.
    order = np.argsort(letters.astype(np.uint64) @ (np.uint64(1) << np.arange(12 * ORDER - 12, -1, -12, dtype=np.uint64)))
    order = order[np.argsort(bucket[order], kind="stable")]
    places = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []
    shard = table["shard"][0].as_py()
    return pa.table({"shard": pa.array([shard] * len(places), pa.int64()), "half": pa.array([1 - shard % 2] * len(places), pa.int32()),
                     "bucket": pa.array([bucket[p[0]] for p in places], pa.int64()), "size": pa.array([len(p) for p in places], pa.int64()),
                     "ngrams": pa.array([_ZSTD.compress(letters[p].T.tobytes(), asbytes=True) for p in places], pa.binary())})


def _once(letters: np.ndarray) -> np.ndarray:
    return letters[_grouped(_keys(letters))[0]]


def _letters(ngrams: bytes, size: int) -> np.ndarray:
    """The rows of characters that ``_wanted`` packed."""
    return np.frombuffer(_ZSTD.decompress(ngrams, 4 * ORDER * size), dtype=np.uint32).reshape(ORDER, size).T


def _contexts(letters: np.ndarray) -> np.ndarray:
    """Whether a row differs from the one before in more than the last character."""
    return np.append(True, (letters[1:, :-1] != letters[:-1, :-1]).any(axis=1))


class _Values:
    """Numbers by key."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order]

    def find(self, keys: np.ndarray, missing: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), missing)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.values[at], missing)


def _answered(wanted: pa.Table, model: pa.Table) -> pa.Table:
    """What the model knows of the n-grams that each shard asks a bucket for: own of each, then rest of each context."""
    texts = pc.utf8_lpad(model["ngram"], ORDER, "\0").to_pylist()
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).reshape(-1, ORDER)
    own = _Values(_keys(letters), model["own"].to_numpy())
    context, _ = _grouped(before := _keys(letters[:, :-1]))
    rest = _Values(before[context], model["rest"].to_numpy()[context])
    values = []
    for ngrams, size in zip(wanted["ngrams"].to_pylist(), wanted["size"].to_pylist(), strict=True):
        letters = _letters(ngrams, size)
        found = own.find(_keys(letters), 0.0), rest.find(_keys(letters[_contexts(letters), :-1]), 1.0)
        values.append(_ZSTD.compress(np.concatenate(found).astype(np.float32).tobytes(), asbytes=True))
    return wanted.select(["shard", "size", "ngrams"]).append_column("known", pa.array(values, pa.binary()))


def _surprises(answer: pa.Table) -> _Values:
    """Minus the log probability of the last character of every n-gram of a shard."""
    parts = [(np.zeros((0, ORDER), dtype=np.uint32), np.zeros(0, dtype=np.float32), np.zeros(0, dtype=np.float32))]
    for ngrams, size, known in zip(*(answer[c].to_pylist() for c in ("ngrams", "size", "known")), strict=True):
        letters = _letters(ngrams, size)
        context = np.cumsum(_contexts(letters))
        values = np.frombuffer(_ZSTD.decompress(known, 4 * (size + int(context[-1]))), dtype=np.float32)
        parts.append((letters, values[:size], values[size:][context - 1]))
    letters, own, rest = (np.concatenate(p) for p in zip(*parts, strict=True))
    keys, length = _keys(letters), np.count_nonzero(letters, axis=1)
    lower = _Values(np.zeros(1, dtype=np.uint64), np.ones(1))
    for order in range(1, ORDER + 1):
        at, k = np.flatnonzero(length == order), ORDER - order
        lower = _Values(keys[at], own[at] + rest[at] * lower.find(keys[at] - letters[at, k] * _FACTORS[k], 1.0))
    lower.values = -np.log(np.maximum(lower.values, _SMALLEST))
    return lower


def _scored(table: pa.Table, answer: pa.Table) -> pa.Table:
    known, totals, table = _surprises(answer), [], unpacked(table)
    for rows in in_slices(table.select(["text"]).to_batches()):
        total, chars = np.zeros(rows.num_rows), np.zeros(rows.num_rows, dtype=np.int64)
        for codes, owner in _characters(rows["text"]):
            inside, letters, which = _distinct(codes, owner)
            total += np.bincount(owner[inside], known.find(_keys(letters), 0.0)[which], rows.num_rows)
            chars += np.bincount(owner[inside], minlength=rows.num_rows)
        totals.append((total, chars))
    return pa.table({**{c: table[c] for c in ("doc_id", "lang", "digest")},
                     "total": np.concatenate([t for t, _ in totals]), "chars": np.concatenate([n for _, n in totals])})


def surprise(documents: DataFrame, model: DataFrame) -> DataFrame:
    """doc_id, lang, digest of the text, its summed surprise (total) and number of characters (chars) for every row."""
    count = max(1, math.ceil(corpus_bytes(documents) / SHARD_BYTES / 2))
    text = F.col("text").cast("string")
    # Odd shards hold one half of the texts, even ones the other.
    shard = F.pmod(F.xxhash64("doc_id", text), F.lit(count)) * 2 + half_of(text)
    shards = documents.select(shard.alias("shard"), F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
                              F.xxhash64(text).alias("digest"), F.coalesce(text, F.lit("")).alias("text")).mapInArrow(packed, "shard long, rows binary")
    wanted = shards.groupBy("shard").applyInArrow(lambda table: released(_wanted(table, count)), "shard long, half int, bucket long, size long, ngrams binary")
    known = wanted.groupBy("half", "bucket").cogroup(model.withColumn("bucket", _bucket("ngram", count)).groupBy("half", "bucket")).applyInArrow(
        lambda asked, part: released(_answered(asked, part)), "shard long, size long, ngrams binary, known binary")
    return shards.groupBy("shard").cogroup(known.groupBy("shard")).applyInArrow(
        lambda table, answer: released(_scored(table, answer)), "doc_id long, lang string, digest long, total double, chars long")


def _by_language(values: dict[str, float], default: float) -> Column:
    known = [F.lit(x) for pair in values.items() for x in pair]
    return F.coalesce(F.create_map(*known)[F.col("lang")], F.lit(default)) if known else F.lit(default)


def _limits(trusted: DataFrame, value: Column, share: float) -> Column:
    """A quantile of the trusted documents of each language, or of all where a language has few."""
    quantile = F.percentile_approx(value, share, 100_000).alias("limit")
    large = trusted.groupBy("lang").agg(F.count("*").alias("n"), quantile).where((F.col("n") >= LEAST_TRUSTED) & F.col("lang").isNotNull())
    return _by_language({r["lang"]: r["limit"] for r in large.collect()}, trusted.agg(quantile).first()[0])


def _judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, lang, digest, score and threshold (both per character) of every document."""
    shared_folder(documents.sparkSession)
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    model = smooth(count_ngrams(with_ids(documents.where(F.octet_length("text") > 0), good)))
    scored = surprise(documents, model).checkpoint()
    trusted = with_ids(scored.where("chars > 0"), good).select("lang", "total", "chars")
    if trusted.isEmpty():
        return scored.select("doc_id", "lang", "digest", F.lit(0.0).alias("score"), F.lit(float("inf")).alias("threshold"))
    typical = _limits(trusted, F.col("total") / F.col("chars"), 0.5)
    score = (F.col("total") + PRIOR_CHARS * typical) / (F.col("chars") + PRIOR_CHARS)
    return scored.select("doc_id", "lang", "digest", score.alias("score"), _limits(trusted, score, QUANTILE).alias("threshold"))


def classify(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, lang, perplexity, threshold and accepted for every document; ``labels`` marks trusted ones with quality 1.

    NULL and empty texts have the typical perplexity of their language and are accepted:
    nothing speaks against them. Repeated rows are judged each. Without trusted documents
    every document is accepted, and an empty table gives an empty result. Other columns are
    dropped.
    """
    return _judged(documents, labels).select("doc_id", "lang", F.exp("score").alias("perplexity"), F.exp("threshold").alias("threshold"),
                                             (F.col("score") <= F.col("threshold")).alias("accepted"))


def keep_good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with their columns, that ``classify`` accepts; the same defined cases hold."""
    poor = _judged(documents, labels).where("score > threshold").select(F.col("doc_id").alias("_poor_id"), F.col("digest").alias("_poor_text"), "lang").distinct()
    few = poor.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    poor = (F.broadcast(poor) if few else poor).alias("poor")
    same = (F.xxhash64(F.col("d.text").cast("string")) == F.col("poor._poor_text")) & F.col("d.doc_id").cast("long").eqNullSafe(
        F.col("poor._poor_id")) & F.col("d.lang").cast("string").eqNullSafe(F.col("poor.lang"))
    return documents.alias("d").join(poor, same, "left_anti")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Perplexity and verdict of every document."""
    return classify(spark.read.parquet(f"{location}/documents.parquet"), spark.read.parquet(f"{location}/labels.parquet"))
