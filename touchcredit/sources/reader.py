"""Reading raw sources with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.sources.schemas import OPTIONAL_COLUMNS, SOURCE_SCHEMAS

_INTEGRAL_WIDTH = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8}


class SourceSchemaError(ValueError):
    """A source lacks a required column or holds it under an unreadable type."""


def _reads_as(actual: T.DataType, declared: T.DataType) -> bool:
    """True when values of ``actual`` type are read as ``declared`` without loss."""
    if actual == declared:
        return True
    a, d = type(actual), type(declared)
    if a in _INTEGRAL_WIDTH and d in _INTEGRAL_WIDTH:
        return _INTEGRAL_WIDTH[a] <= _INTEGRAL_WIDTH[d]
    if isinstance(actual, T.DecimalType) and isinstance(declared, T.DecimalType):
        return (actual.scale <= declared.scale
                and actual.precision - actual.scale <= declared.precision - declared.scale)
    return False


def conform_to_schema(df: DataFrame, declared: T.StructType,
                      optional: frozenset[str] = frozenset(), source: str = "source") -> DataFrame:
    """Project ``df`` onto ``declared``, checking every required column.

    A missing optional column becomes a typed NULL. A missing required column,
    or one whose stored type cannot be read as the declared type without loss,
    raises ``SourceSchemaError`` naming it. Values are never altered; a lossless
    integer or decimal widening is the only conversion applied.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    columns = []
    for field in declared.fields:
        if field.name not in present:
            if field.name in optional:
                columns.append(F.lit(None).cast(field.dataType).alias(field.name))
                continue
            problems.append(f"missing required column '{field.name}'")
            continue
        actual = present[field.name]
        if not _reads_as(actual, field.dataType):
            problems.append(f"column '{field.name}' is {actual.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
            continue
        c = F.col(field.name)
        columns.append((c if actual == field.dataType else c.cast(field.dataType)).alias(field.name))
    if problems:
        raise SourceSchemaError(f"{source}: " + "; ".join(problems))
    return df.select(*columns)


def source_path(location: str, name: str) -> str:
    """Path of source ``name`` under ``location``: a ``<name>.parquet`` file or folder."""
    return os.path.join(location, f"{name}.parquet")


def read_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read raw source ``name`` from Parquet under ``location`` with its declared schema.

    Rows come back once per stored occurrence and untouched; only the declared
    columns are kept, so later projections still prune the Parquet scan.
    """
    if name not in SOURCE_SCHEMAS:
        raise KeyError(f"unknown source '{name}'; known: {sorted(SOURCE_SCHEMAS)}")
    df = spark.read.parquet(source_path(location, name))
    return conform_to_schema(df, SOURCE_SCHEMAS[name], OPTIONAL_COLUMNS.get(name, frozenset()), name)



def source_identity(spark: SparkSession, name: str, location: str) -> str:
    """A tag of the files that source ``name`` consists of: their names, sizes and times.

    Only the folder is listed; the files are not opened. The tag changes when the source is
    delivered anew, so jobs can tell a batch they have merged from one that has yet to be.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(source_path(location, name))
    each = F.xxhash64(F.substring_index("path", "/", -1), "length", F.unix_micros("modificationTime"))
    count, tag = files.agg(F.count(F.lit(1)), F.bit_xor(each)).first()
    return f"{name}@{count}-{(tag or 0) % 2**64:016x}"
