"""Repair conversations whose turns are blank, repeated, cut off, missing or under the wrong role.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. The cheapest edits are found by dynamic programming over the places of that
pattern: keep a turn (free), give it the role that fits (1), delete it (2, required for blank
and repeated turns) or insert an empty turn (5); a cut-off turn that stays costs 5 more. The
edits of a conversation, written K, R, D and I in order, are its audit; of equally cheap ones the
least in ASCII order is taken.

Long conversations are repaired in parallel chunks (rank-convergence Viterbi). The cost of
finishing from each place is computed backwards. A chunk that does not yet know the costs at
its end starts from speculative ones. Fix-up passes then hand each chunk the costs its
right neighbour found and rerun it, until these differ from the ones used only by a constant,
which changes no decision; after a few turns they nearly always do. The stitched costs then
drive the tracing of the edits from the front.

Turns are sorted by range, not by conversation, so one that holds a third of all turns is
spread over many tasks. Only a code of one byte per turn is gathered per chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.workspace import new_folder

#: Most turns of a chunk.
CHUNK_TURNS = 10_000
#: Blank by this rule: nothing but white space of ASCII.
_TEXT = r"[^\x20\x09-\x0D]"
_CUT_OFF = r"[^.!?\x20\x09-\x0D][\x20\x09-\x0D]*\z"
FAULTS = ("blank", "duplicate", "truncated")

# Places in the pattern: 0 at the start, 1 after the system turn, 2 after a user turn, 3 after an assistant turn.
_NEXT = np.array([2, 2, 3, 2])
_ENDS = np.array([0, 10, 5, 0])
_KEEP, _ROLE, _DELETE, _INSERT, _CUT = 0, 1, 2, 5, 5
#: Place that keeping a turn leads to, by its role (system, user, assistant, other) and the place before; -1 if it does not fit.
_KEPT = np.array([[1, -1, -1, -1], [2, 2, -1, 2], [-1, -1, 3, -1], [-1, -1, -1, -1]])
_FAR = 1 << 40
#: Whether a turn's role may follow that of the turn before.
_FOLLOWS = np.array([[False, True, False, False], [False, False, True, False], [False, True, False, False], [False] * 4])

#: In ASCII order, which breaks ties.
_LETTERS = np.frombuffer(b"DIKR", dtype=np.uint8)

#: A turn's code is its role (0 to 3) plus 4 if it must go, or 8 if it is cut off.
_MUST_GO, _CUT_CODE = 4, 8


def _choices(code: np.ndarray, after: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost of finishing from ``place`` by deleting, keeping and re-roling a turn; ``after`` are the costs behind it."""
    row = np.arange(len(code)).reshape(-1, *[1] * (place.ndim - 1))
    code = code.reshape(row.shape)
    stay = np.where(code & _MUST_GO, _FAR, np.where(code & _CUT_CODE, _CUT, 0))
    kept = _KEPT[code & 3, place]
    return (_DELETE + after[row, place], stay + np.where(kept < 0, _FAR, _KEEP + after[row, kept]), stay + _ROLE + after[row, _NEXT[place]])


class Chunks:
    """Codes of many chunks, side by side; ``behind`` holds the costs at the end of each chunk."""

    def __init__(self, codes: pa.Array, behind: pa.Array):
        self.offset = np.cumsum([0, *(len(c) for c in codes.to_pylist())])
        self.code = np.frombuffer(b"".join(codes.to_pylist()), dtype=np.uint8).astype(np.int64)
        length = np.diff(self.offset)
        # Longest first: the chunks that still have a turn at some distance are then the first ones.
        self.order = np.argsort(-length, kind="stable")
        self.start, self.end = self.offset[:-1][self.order], self.offset[1:][self.order]
        self.active = np.searchsorted(-length[self.order], -np.arange(1, length.max(initial=0) + 1), side="right")
        self.after = np.zeros((len(self.code), 4), dtype=np.int64)
        self.front = np.array(behind.to_pylist(), dtype=np.int64).reshape(-1, 4)
        front = self.front[self.order]
        places = np.broadcast_to(np.arange(4), front.shape)
        for step, many in enumerate(self.active):
            at = self.end[:many] - 1 - step
            self.after[at] = front[:many]
            best = np.minimum.reduce(_choices(self.code[at], front[:many], places[:many]))
            for _ in range(2):
                best = np.minimum(best, _INSERT + best[:, _NEXT])
            front[:many] = best
        self.front[self.order] = front

    def trace(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Follow the cheapest edits from ``place``, the least letter first.

        Returns the place each chunk ends in, and for every turn its letters (inserts before it, then its own) and the place behind it.
        """
        place = place[self.order].copy()
        letters, behind = np.zeros((len(self.code), 3), dtype=np.uint8), np.zeros(len(self.code), dtype=np.int64)
        for step, many in enumerate(self.active):
            at = self.start[:many] + step
            code, after = self.code[at], self.after[at]
            waiting = np.ones(many, dtype=bool)
            for turn in range(3):
                here = place[:many]
                delete, keep, role = _choices(code, after, here)
                once = np.minimum.reduce(_choices(code, after, _NEXT[here]))
                twice = np.minimum.reduce(_choices(code, after, _NEXT[_NEXT[here]]))
                options = np.array([delete, _INSERT + np.minimum(once, _INSERT + twice), keep, role])
                pick = options.argmin(axis=0)
                letters[at[waiting], turn] = _LETTERS[pick[waiting]]
                moved = np.select([pick == 0, pick == 2], [here, _KEPT[code & 3, here]], _NEXT[here])
                place[:many] = np.where(waiting, moved, here)
                waiting &= pick == 1
                if not waiting.any():
                    break
            behind[at] = place[:many]
        ends = np.empty_like(place)
        ends[self.order] = place
        return ends, letters, behind


def _with_codes(turns: DataFrame) -> DataFrame:
    """Turns in order, with the first fault of each; ``spot`` grows along every conversation."""
    role, text = F.coalesce(F.col("role").cast("string"), F.lit(" ")), F.coalesce(F.col("text").cast("string"), F.lit(" "))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    # The last key only parts equal rows, which may be many and may stand in any order.
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text")] + [F.col("copy")]
    placed = (rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
              .drop("copy").withColumn("spot", F.monotonically_increasing_id()))
    folder = new_folder(turns.sparkSession)
    placed.write.parquet(folder)
    placed = turns.sparkSession.read.parquet(folder)
    said = F.struct("conv_id", F.md5(F.to_binary(F.concat_ws(":", F.length("role"), "role", "text"), F.lit("utf-8"))).alias("said"))
    first = placed.groupBy(said.alias("said")).agg(F.min("spot").alias("first"))
    # Held in a struct once more, so that the join can split a turn that very many rows repeat.
    first = first.select(F.struct("said").alias("key"), "first")
    seen = placed.join(first, F.struct(said.alias("said")) == F.col("key")).drop("key")
    fault = (F.when(~F.col("text").rlike(_TEXT), FAULTS[0]).when(F.col("spot") > F.col("first"), FAULTS[1])
             .when(F.col("text").rlike(_CUT_OFF), FAULTS[2]))
    return seen.withColumn("fault", fault).drop("first")


def _as_chunks(turns: DataFrame) -> DataFrame:
    """conv_id, chunk (growing along the conversation), its spots and the codes of its turns."""
    initial = F.substr("role", F.lit(1), F.lit(1))
    code = (F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
            + F.when(F.col("fault").isin(*FAULTS[:2]), _MUST_GO).when(F.col("fault") == FAULTS[2], _CUT_CODE).otherwise(0))
    chunk = F.col("spot") - F.pmod(F.col("spot").bitwiseAND(F.lit((1 << 33) - 1)), F.lit(CHUNK_TURNS))
    rows = F.sort_array(F.collect_list(F.struct("spot", F.lpad(F.hex(code), 2, "0").alias("code"))))
    grouped = turns.groupBy("conv_id", chunk.alias("chunk")).agg(rows.alias("rows"))
    # Named by its first turn, as a stretch of spots may hold the turns of several conversations.
    return grouped.select("conv_id", F.col("rows.spot")[0].alias("chunk"), F.col("rows.spot").alias("spots"), F.unhex(F.array_join("rows.code", "")).alias("codes"))


_EDITED = ("conv_id long, chunk long, spots array<long>, audit string, cost long, illegal long, inserted array<int>, edit array<string>, "
           "place array<int>, ending long")


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of every chunk, entered at ``place`` with the costs ``behind`` it."""
    for batch in batches:
        chunks = Chunks(batch["codes"], batch["behind"])
        ends, letters, places = chunks.trace(batch["place"].to_numpy(zero_copy_only=False))
        # Behind the last turn, what the pattern still lacks is inserted.
        ending = _ENDS[ends] // _INSERT * batch["last"].to_numpy(zero_copy_only=False)
        written = letters.ravel() > 0
        text, cut = letters.ravel()[written].tobytes().decode(), np.append(0, np.cumsum(written))[chunks.offset * 3]
        audit = [text[a:b] + "I" * int(n) for a, b, n in zip(cut[:-1], cut[1:], ending, strict=True)]
        own = letters.max(axis=1, where=letters != _LETTERS[1], initial=0)
        inserted = (letters == _LETTERS[1]).sum(axis=1)
        paid = (np.where(own == _LETTERS[0], _DELETE, np.where(chunks.code & _CUT_CODE, _CUT, 0) + _ROLE * (own == _LETTERS[3])) + _INSERT * inserted)
        role = chunks.code & 3
        wrong = np.append(0, ~_FOLLOWS[role[:-1], role[1:]]) if len(role) else role
        wrong[chunks.offset[:-1]] = 0
        total = lambda values: np.diff(np.append(0, np.cumsum(values))[chunks.offset])
        lists = lambda values: pa.ListArray.from_arrays(pa.array(chunks.offset, pa.int32()), values)
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], batch["chunk"], batch["spots"], pa.array(audit, pa.string()), pa.array(total(paid) + _INSERT * ending, pa.int64()),
             pa.array(total(wrong), pa.int64()), lists(pa.array(inserted, pa.int32())),
             lists(pa.array(["D", "K", "R"]).take(pa.array(np.searchsorted(_LETTERS[[0, 2, 3]], own)))), lists(pa.array(places, pa.int32())),
             pa.array(ending, pa.int64())],
            ["conv_id", "chunk", "spots", "audit", "cost", "illegal", "inserted", "edit", "place", "ending"])


def _solve(chunks: DataFrame) -> DataFrame:
    """The edits of every chunk."""
    costs = "array<long>"
    with_shape = lambda array: pa.array((array - array.min(axis=1, keepdims=True)).tolist(), pa.list_(pa.int64()))

    def backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            front = with_shape(Chunks(batch["codes"], batch["behind"]).front)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["chunk"], batch["behind"], front], ["conv_id", "chunk", "behind", "front"])

    def onwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            solved = Chunks(batch["codes"], batch["behind"])
            ends = [solved.trace(np.full(batch.num_rows, place))[0] for place in range(4)]
            yield pa.RecordBatch.from_arrays([batch["conv_id"], batch["chunk"], pa.array(np.stack(ends, axis=1).tolist(), pa.list_(pa.int64()))],
                                             ["conv_id", "chunk", "ends"])

    # The conversation in a struct, so that NULL is one like the others.
    conversation = Window.partitionBy("conv_id")
    along = conversation.orderBy("chunk")
    at_end = F.array(*[F.lit(int(c)).cast("long") for c in _ENDS])
    marked = chunks.withColumn("last", F.lead("chunk").over(along).isNull()).withColumn("first", F.lag("chunk").over(along).isNull())
    # Conversations of one chunk know the costs at their end and start at place 0: one pass does.
    done = marked.where("first and last").withColumn("behind", at_end).withColumn("place", F.lit(0).cast("long")).mapInArrow(_edit, _EDITED)
    parts = marked.where("not (first and last)")
    if parts.isEmpty():
        return done
    used = parts.select("chunk", at_end.alias("behind"))
    while True:
        found = parts.join(used, "chunk").mapInArrow(backwards, f"conv_id long, chunk long, behind {costs}, front {costs}").checkpoint()
        known = found.select("chunk", F.coalesce(F.lead("front").over(along), at_end).alias("known"), "behind")
        used = known.select("chunk", F.col("known").alias("behind"))
        if known.where("known <> transform(behind, c -> c - array_min(behind))").isEmpty():
            break
    solved = parts.join(used, "chunk")
    # A few bytes per chunk are put in order here, to follow the places from the front.
    earlier = F.sort_array(F.collect_list(F.struct("chunk", "ends")).over(along.rowsBetween(Window.unboundedPreceding, -1)))
    place = F.aggregate(earlier, F.lit(0).cast("long"), lambda at, part: F.element_at(part["ends"], (at + 1).cast("int")))
    entered = solved.mapInArrow(onwards, f"conv_id long, chunk long, ends {costs}").select("chunk", place.alias("place"))
    return done.unionAll(solved.join(entered, "chunk").mapInArrow(_edit, _EDITED))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation; returns its turns after the repair and a report.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are taken by
    number, NULL first, then by role and text. A NULL role or text is one space, so the turn
    is blank or needs a role. Rows with a NULL conv_id are one conversation. An empty table
    gives two empty ones.

    The turns come with conv_id, ``spot`` and ``part`` (which order them), role and text. The
    report has, per conv_id, the turns that are blank, duplicate (same role and text seen
    earlier) or truncated (by their first fault), ``illegal`` neighbours whose roles cannot
    follow each other, ``gaps`` in the numbering, and the cost and audit of the repair.
    """
    judged = _with_codes(turns)
    folder = new_folder(turns.sparkSession)
    _solve(_as_chunks(judged)).write.parquet(folder)
    solved = turns.sparkSession.read.parquet(folder)
    return _repaired(judged, solved), _report(judged, solved)


def _repaired(judged: DataFrame, solved: DataFrame) -> DataFrame:
    """Apply the edits to the turns."""
    edits = solved.select(F.explode(F.arrays_zip("spots", "inserted", "edit", "place")).alias("e"), F.array_max("spots").alias("last"), "ending")
    edits = edits.select("e.*", F.when(F.col("e.spots") == F.col("last"), F.col("ending")).otherwise(0).alias("ending"))
    user, assistant = F.lit("user"), F.lit("assistant")
    new = lambda role: F.struct(role.alias("role"), F.lit("").alias("text"))
    fits = F.when(F.col("place") == 2, user).otherwise(assistant)
    other = F.when(F.col("place") == 2, assistant).otherwise(user)
    none = F.array().cast("array<struct<role:string,text:string>>")
    own = F.when(F.col("edit") == "D", none).otherwise(F.array(F.struct(F.when(F.col("edit") == "R", fits).otherwise(F.col("role")).alias("role"), "text")))
    before = F.when(F.col("inserted") == 1, F.array(new(other))).when(F.col("inserted") == 2, F.array(new(fits), new(other))).otherwise(none)
    after = F.when(F.col("ending") == 1, F.array(new(assistant))).when(F.col("ending") == 2, F.array(new(user), new(assistant))).otherwise(none)
    turns = judged.select("conv_id", "spot", "role", "text").join(edits, F.col("spot") == F.col("spots"))
    return turns.select("conv_id", "spot", F.posexplode(F.concat(before, own, after)).alias("part", "turn")).select("conv_id", "spot", "part", "turn.*")


def _report(judged: DataFrame, solved: DataFrame) -> DataFrame:
    """One row per conversation."""
    along = Window.partitionBy("conv_id").orderBy("chunk")
    count = lambda fault: F.count(F.when(F.col("fault") == fault, F.lit(1))).alias(fault)
    faults = judged.groupBy("conv_id").agg(
        *[count(fault) for fault in FAULTS],
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    # Neighbours that lie in two chunks are compared here, one pair per chunk.
    ends = F.array_contains(F.array(*[F.lit(p) for p in ("su", "ua", "au")]), F.concat(F.lag("last_role").over(along), "first_role"))
    initial = F.substr("role", F.lit(1), F.lit(1))
    edges = solved.select("conv_id", "chunk", "audit", "cost", "illegal", F.array_min("spots").alias("low"), F.array_max("spots").alias("high"))
    known = judged.select("spot", initial.alias("initial"))
    edges = (edges.join(known.select(F.col("spot").alias("low"), F.col("initial").alias("first_role")), "low")
             .join(known.select(F.col("spot").alias("high"), F.col("initial").alias("last_role")), "high"))
    edges = edges.withColumn("illegal", F.col("illegal") + F.when(~ends, 1).otherwise(0))
    repairs = edges.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "audit"))), lambda c: c["audit"]), "").alias("audit"))
    return faults.join(repairs, faults["conv_id"].eqNullSafe(repairs["conv_id"])).select(
        faults["conv_id"], "gaps", *FAULTS, "illegal", "cost", "audit")
