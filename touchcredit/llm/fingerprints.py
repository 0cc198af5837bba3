"""Fingerprints of documents that tell how much of one version is left in another.

A text is cut into its paragraphs, long ones into stretches of ``STRETCH_CHARS`` characters,
and each is hashed. The fingerprint is an invertible Bloom lookup sketch of these digests:
every digest is added to one cell in each of three tables, and a cell keeps the number, the
exclusive or of the digests and that of their check sums. Subtracting the cells of two
versions cancels what they share. Peeling then takes a digest out of each cell that holds a
single one, which leaves others alone in turn, until all differing digests are recovered.
Where a sketch is too small for the difference, a larger one is tried: the digests are dealt
into parts with a sketch each, as many as the failed sketch's counts call for, so that the work
grows with the paragraphs and not with their square. A part that fails is dealt into smaller ones,
and where one of these fails too, the digests themselves are compared.

All of it runs as built-in column expressions within a row; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

STRETCH_CHARS = 120
#: Cells per table; the three tables of a sketch recover about 20 differing paragraphs.
TABLE_CELLS = 10
TABLES = 3
#: Differing paragraphs that a part of a larger sketch is meant for.
PART_CHANGES = 12
#: Most parts of a sketch; differences beyond that are found by comparing the digests.
MOST_PARTS = 512
#: Parts that a part is dealt into when its own sketch is too small.
SMALLER_PARTS = 4
#: Rounds of peeling; each one takes out all digests that are alone in a cell.
ROUNDS = 12
#: Bits of a digest that choose its cell in each table.
_BITS = 20
_CHECK = 0xFFFF


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once."""
    return F.transform(F.array(value), use)[0]


def paragraph_digests(text: Column) -> Column:
    """Hashes of the distinct paragraphs of a text, as an array of bigint; NULL and empty texts have none."""
    pieces = F.regexp_extract_all(F.coalesce(text.cast("string"), F.lit("")), F.lit(f"[^\\n]{{1,{STRETCH_CHARS}}}"), F.lit(0))
    return F.array_distinct(F.transform(pieces, lambda p: F.xxhash64(p)))


def _cell_bits() -> Column:
    """One bit for each cell of the three tables."""
    return F.array(*[F.lit(1 << place).cast("long") for place in range(TABLES * TABLE_CELLS)])


def _places(digest: Column) -> Column:
    """The digest's cell in each table as set bits of one number; cells are numbered through all tables."""
    one = F.lit(1).cast("long")
    place = lambda t: F.pmod(F.shiftrightunsigned(digest, t * _BITS), F.lit(TABLE_CELLS).cast("long")).cast("int") + t * TABLE_CELLS
    return reduce(Column.bitwiseOR, [F.call_function("shiftleft", one, place(t)) for t in range(TABLES)])


def _check(digest: Column) -> Column:
    return F.xxhash64(digest).bitwiseAND(F.lit(_CHECK).cast("long"))


def _placed(digests: Column) -> Column:
    """The digests as (digest, check, places), worked out once for all cells."""
    return F.transform(digests, lambda d: F.struct(d.alias("digest"), _check(d).alias("check"), _places(d).alias("places")))


def _cells(placed: Column) -> Column:
    zero = F.lit(0).cast("long")

    def total(held: Column) -> Column:
        return F.struct(F.size(held).alias("n"), F.aggregate(held, zero, lambda a, d: a.bitwiseXOR(d["digest"])).alias("digest"),
                        F.aggregate(held, zero, lambda a, d: a.bitwiseXOR(d["check"])).alias("check"))

    return F.transform(_cell_bits(), lambda bit: _let(F.filter(placed, lambda d: d["places"].bitwiseAND(bit) != 0), total))


def sketch(digests: Column) -> Column:
    """The cells of the three tables, one after the other, as an array of (n, digest, check)."""
    return _let(_placed(digests), _cells)


def as_text(cells: Column) -> Column:
    """A sketch as text: number, digest and check sum of every cell in hexadecimal digits."""
    return F.lower(F.array_join(F.transform(cells, lambda c: F.concat_ws(".", F.hex(c["n"]), F.hex(c["digest"]), F.hex(c["check"]))), " "))


def subtract(new: Column, old: Column) -> Column:
    """Cells of what differs; a negative number stands for digests that only ``old`` has."""
    return F.zip_with(new, old, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["digest"].bitwiseXOR(b["digest"]).alias("digest"), a["check"].bitwiseXOR(b["check"]).alias("check")))


def peel(difference: Column) -> Column:
    """The differing digests as an array of (digest, n), n being 1 for new ones and -1 for old; NULL if the sketch is too small."""
    found = "array<struct<digest:bigint,n:int>>"

    def alone(held: Column) -> Column:
        single = F.filter(held, lambda c: (F.abs(c["n"]) == 1) & (_check(c["digest"]) == c["check"]))
        return F.array_distinct(F.transform(single, lambda c: F.struct(
            c["digest"].alias("digest"), c["n"].alias("n"), c["check"].alias("check"), _places(c["digest"]).alias("places"))))

    def without(cell: Column, bit: Column, taken: Column) -> Column:
        return F.aggregate(F.filter(taken, lambda d: d["places"].bitwiseAND(bit) != 0), cell, lambda c, d: F.struct(
            (c["n"] - d["n"]).alias("n"), c["digest"].bitwiseXOR(d["digest"]).alias("digest"), c["check"].bitwiseXOR(d["check"]).alias("check")))

    def step(state: Column, _: Column) -> Column:
        return F.when(state["done"], state).otherwise(_let(alone(state["cells"]), lambda taken: F.struct(
            F.when(F.size(taken) == 0, state["cells"]).otherwise(F.zip_with(state["cells"], _cell_bits(), lambda c, bit: without(c, bit, taken))).alias("cells"),
            (F.size(taken) == 0).alias("done"), F.concat(state["found"], F.transform(taken, lambda d: F.struct(d["digest"].alias("digest"), d["n"].alias("n")))).alias("found"))))

    start = F.struct(difference.alias("cells"), F.lit(False).alias("done"), F.array().cast(found).alias("found"))
    left = lambda state: F.exists(state["cells"], lambda c: (c["n"] != 0) | (c["digest"] != 0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step, lambda state: F.when(~left(state), state["found"]))


def _in_parts(new: Column, old: Column, parts: Column, retry: Column | None = None) -> Column:
    """The differing ones of placed digests by a sketch for each part of them; NULL if that fails.

    A part whose sketch is too small is dealt into ``retry`` smaller ones.
    """
    # Parts of parts go by the check sum, which does not depend on what chose the part.
    share = lambda d, count: F.pmod(d["check"] if retry is None else F.shiftrightunsigned(d["digest"], 7), count)

    def of_part(a: Column, b: Column) -> Column:
        found = peel(subtract(_cells(a), _cells(b)))
        return found if retry is None else F.coalesce(found, _in_parts(a, b, retry))

    def found(count: Column) -> Column:
        part = lambda digests, number: F.filter(digests, lambda d: share(d, count) == number)
        return F.transform(F.sequence(F.lit(0).cast("long"), count - 1),
                           lambda i: _let(F.struct(part(new, i).alias("new"), part(old, i).alias("old")), lambda p: of_part(p["new"], p["old"])))

    return F.when(parts <= MOST_PARTS, F.flatten(_let(parts, found)))


def changed_paragraphs(new: Column, old: Column, new_sketch: Column, old_sketch: Column) -> Column:
    """Digests that only one of two versions has, as (digest, n), n being 1 for ``new`` and -1 for ``old``.

    Each version is given by its paragraph digests and their sketch.
    """
    only = lambda a, b, n: F.transform(F.array_except(a, b), lambda d: F.struct(d.alias("digest"), F.lit(n).alias("n")))

    def of(difference: Column) -> Column:
        # Squared counts add up to about one per differing digest and table.
        size = F.aggregate(difference, F.lit(0).cast("long"), lambda a, c: a + c["n"] * c["n"]) / TABLES
        most = F.least(size, F.size(new) + F.size(old))
        parts = F.greatest(F.lit(2), F.ceil(most / PART_CHANGES)).cast("long")
        larger = _let(F.struct(_placed(new).alias("new"), _placed(old).alias("old")),
                      lambda placed: _in_parts(placed["new"], placed["old"], parts, F.lit(SMALLER_PARTS).cast("long")))
        return F.coalesce(F.when(size <= TABLES * TABLE_CELLS, peel(difference)), larger, F.concat(only(new, old, 1), only(old, new, -1)))

    return _let(subtract(new_sketch, old_sketch), of)


def likeness(new: Column, old: Column, changed: Column) -> Column:
    """Share of their paragraphs that two versions have in common, from 0 to 1; two texts without any are alike."""
    both = F.size(new) + F.size(old)
    return _let(F.size(changed), lambda differing: F.when(both == 0, 1.0).otherwise((both - differing) / (both + differing)).cast("double"))
