"""Loading the nine source tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet`` (a file or a directory of part
files). Tables are read with their declared schema, so a scan never infers types from data and
Catalyst can prune columns and push range filters on the raw millisecond columns into the scan.
Before a table is used, its stored schema (read from Parquet footers only) is compared with the
declared one and a mismatch is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from classlens.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table whose columns or types differ from its declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def read_table(spark: SparkSession, data_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one source table with its declared schema, rejecting a stored schema that differs."""
    declared = SOURCE_SCHEMAS[name]
    path = table_path(data_dir, name)
    if validate:
        stored = spark.read.parquet(path).schema
        if _shape(stored) != _shape(declared):
            raise SchemaMismatch(
                f"table {name} at {path} has columns {_shape(stored)}, expected {_shape(declared)}"
            )
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class Tables:
    """The platform's source tables as DataFrames, one attribute per table."""

    users: DataFrame
    schools: DataFrame
    classes: DataFrame
    class_members: DataFrame
    assignments: DataFrame
    submissions: DataFrame
    homeworks: DataFrame
    activations: DataFrame
    areas: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SOURCE_SCHEMAS}


class StoredTables(Tables):
    """The source tables of a folder; each is read, and its schema checked, when it is first used."""

    def __init__(self, spark: SparkSession, data_dir: str, validate: bool = True):
        self.__dict__["_read"] = lambda name: read_table(spark, data_dir, name, validate)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self.__dict__.setdefault(name, self._read(name))


def load_tables(spark: SparkSession, data_dir: str, validate: bool = True) -> Tables:
    """The nine source tables in ``data_dir``, read as they are used."""
    return StoredTables(spark, data_dir, validate)


def tables_from_frames(frames: dict[str, DataFrame]) -> Tables:
    """Build a ``Tables`` bundle from DataFrames already in hand, checking their schemas."""
    out = {}
    for name, declared in SOURCE_SCHEMAS.items():
        df = frames[name]
        if _shape(df.schema) != _shape(declared):
            raise SchemaMismatch(f"table {name} has columns {_shape(df.schema)}, expected {_shape(declared)}")
        out[name] = df
    return Tables(**out)
