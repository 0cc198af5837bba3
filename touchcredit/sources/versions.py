"""Keyed tables that keep what earlier runs stored.

A stored table is a folder of Parquet parts and one small record per version::

    <table>/parts/<id>      rows; written once, never changed or removed
    <table>/refused/<id>    batch rows that a merge refused, with table, run and reason
    <table>/versions/<id>   one JSON record: which parts make up a version

The record is written last, so a run that stops half-way leaves the table as it was, and a
DataFrame read from a version stays readable while later runs add theirs.

A version is a base part and the changes since, newest last. A merge adds the usable rows of
its batch as one more change; it reads and writes nothing else. Reading takes, for each
key, the newest change, and the base rows of all other keys. Once the changes are many, or
large beside the base, the merge writes the resolved table as the next base instead.

A batch is known by the ``source`` it came from. Merging a source that is merged already
changes nothing and returns the version it made, so a run can be repeated or restarted.
One run at a time may write a table; a second one notices at its commit and raises.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.sources.upsert import quarantined_rows, usable_batch_rows

#: Most changes that a version holds beside its base, and their most rows as a share of the base's.
MAX_CHANGES = 8
MAX_CHANGED_SHARE = 0.25

RECORD = "version int, written double, source string, base string, changes array<string>, refused string"


@dataclass(frozen=True)
class Version:
    """One stored state of a table, by the names of its parts."""

    number: int
    source: str
    base: str
    changes: tuple[str, ...] = ()
    refused: str | None = None


def newest_rows(base: DataFrame, changes: list[DataFrame], key: str) -> DataFrame:
    """Rows of ``base`` whose key no change holds, and the newest change of every other key.

    A key occurs at most once in each change; its rows in the base stay as they are, repeats included.
    """
    if not changes:
        return base
    stacked = None
    for age, change in enumerate(changes):
        part = change.select(*base.columns).withColumn("__age", F.lit(age))
        stacked = part if stacked is None else stacked.unionByName(part)
    if len(changes) > 1:
        row = F.struct(*[F.col(c) for c in base.columns])
        stacked = stacked.groupBy(F.col(key).alias("__key")).agg(F.max_by(row, "__age").alias("__row")).select("__row.*")
    newest = stacked.select(*base.columns)
    return base.join(newest.select(key), on=key, how="left_anti").select(*base.columns).unionByName(newest)


class StoredTable:
    """The table at ``path``; ``key`` is the column that merges match on, None for a table that is only replaced."""

    def __init__(self, spark: SparkSession, path: str, key: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key

    def versions(self) -> list[Version]:
        """All versions, oldest first; empty when nothing has been stored."""
        return [version for _, version in self._records()]

    def _records(self) -> list[tuple[str, Version]]:
        try:
            rows = (self.spark.read.schema(RECORD).json(f"{self.path}/versions/*")
                    .select("*", F.input_file_name().alias("file")).collect())
        except AnalysisException as missing:
            if "PATH_NOT_FOUND" not in str(missing):
                raise
            return []
        found: dict[int, tuple[str, Version]] = {}
        for r in sorted(rows, key=lambda r: (r["version"], r["written"], r["file"])):
            found.setdefault(r["version"], (r["file"], Version(r["version"], r["source"], r["base"], tuple(r["changes"]), r["refused"])))
        return [found[number] for number in sorted(found)]

    def current(self) -> Version | None:
        return versions[-1] if (versions := self.versions()) else None

    def _part(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/parts/{name}")

    def _write(self, rows: DataFrame, folder: str = "parts") -> str:
        name = uuid.uuid4().hex
        rows.write.parquet(f"{self.path}/{folder}/{name}")
        return name

    def read(self, version: Version | None = None) -> DataFrame:
        """The rows as ``version`` left them; by default, as the last run did."""
        version = version or self.current()
        if version is None:
            raise ValueError(f"nothing is stored at {self.path}")
        return newest_rows(self._part(version.base), [self._part(c) for c in version.changes], self.key)

    def _commit(self, number: int, source: str, base: str, changes: tuple[str, ...] = (), refused: str | None = None) -> Version:
        name = uuid.uuid4().hex
        record = [(number, time.time(), source, base, list(changes), refused)]
        self.spark.createDataFrame(record, RECORD).coalesce(1).write.json(f"{self.path}/versions/{name}")
        file, version = next(r for r in self._records() if r[1].number == number)
        if f"/{name}/" not in file:
            raise RuntimeError(f"another run stored version {number} of {self.path} at the same time; run this one again")
        return version

    def replace(self, rows: DataFrame, source: str) -> Version:
        """Store ``rows`` as the whole table, unless the table was last stored from the same source."""
        last = self.current()
        if last and last.source == source:
            return last
        return self._commit(last.number + 1 if last else 0, source, self._write(rows))

    def merge(self, batch: DataFrame, source: str, name: str) -> Version:
        """Merge ``batch`` by key; the first run stores every row as it is, repeats included.

        Later batches follow ``touchcredit.sources.upsert``: NULL keys and keys sent with
        differing contents are refused and stored with ``name``, the number of the version
        and the reason; every other key replaces its stored rows.
        """
        versions = self.versions()
        if known := next((v for v in versions if v.source == source), None):
            return known
        if not versions:
            return self._commit(0, source, self._write(batch))
        last = versions[-1]
        number = last.number + 1
        batch = batch.select(*self._part(last.base).columns)
        refused = self._write(quarantined_rows(batch, self.key, name).withColumn("run", F.lit(number)), "refused")
        changes = (*last.changes, self._write(usable_batch_rows(batch, self.key)))
        if len(changes) <= MAX_CHANGES and self._rows(changes) <= MAX_CHANGED_SHARE * self._rows((last.base,)):
            return self._commit(number, source, last.base, changes, refused)
        resolved = newest_rows(self._part(last.base), [self._part(c) for c in changes], self.key)
        return self._commit(number, source, self._write(resolved), refused=refused)

    def _rows(self, parts: tuple[str, ...]) -> int:
        """Number of rows, which Parquet keeps beside the data."""
        return sum(self._part(p).count() for p in parts)

    def refused(self) -> DataFrame | None:
        """All rows that merges refused, with ``table_name``, ``run`` and ``reason``; None before the first merge."""
        names = [v.refused for v in self.versions() if v.refused]
        return self.spark.read.parquet(*[f"{self.path}/refused/{n}" for n in names]) if names else None
