"""Reading the raw source tables with their declared schemas.

Every reader takes the folder as an argument.  Tables are read lazily and
with the declared schema, so no footer scan is needed to plan a query and
Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from touchline.sources.schemas import TABLES, TableSpec


class SchemaMismatch(ValueError):
    """A source file lacks a declared column or stores it with another type."""


def source_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}"


def check_schema(actual: T.StructType, spec: TableSpec) -> None:
    """Fail when a declared column is missing or has another type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in spec.schema.fields:
        if field.name not in found:
            problems.append(f"{spec.name}.{field.name} is missing")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{spec.name}.{field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))


def read_source(spark: SparkSession, root: str, name: str, verify: bool = False, fmt: str = "parquet") -> DataFrame:
    """One raw table, typed by its declaration.

    Parquet: with ``verify`` the file's own schema is compared with the
    declaration first and a mismatch raises ``SchemaMismatch``; without it
    the declared schema is applied directly (a type conflict still fails at
    scan time).  CSV (``fmt='csv'``, a file or folder ``<name>.csv`` with a
    header): columns bind by position and a value that does not parse fails
    the read.
    """
    spec = TABLES[name]
    path = source_path(root, name, fmt)
    if fmt == "csv":
        return load_csv_typed(spark, path, spec.schema)
    if verify:
        check_schema(spark.read.parquet(path).schema, spec)
    return spark.read.schema(spec.schema).parquet(path)


def load_csv_typed(
    spark: SparkSession, path: str, schema: T.StructType, header: bool = True
) -> DataFrame:
    """Read UTF-8 CSV into a declared schema, binding columns by position.

    Header names are ignored (files may spell them differently from the
    declaration); an empty field is NULL and a value that does not parse as
    its declared type fails the read.  Note that a bare ``count()`` may skip
    parsing, so validate by materialising every column.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("encoding", "UTF-8")
        .option("mode", "FAILFAST")
        .option("enforceSchema", True)
        .csv(path)
    )


class Sources:
    """Lazy access to the raw tables under one folder.

    ``raw(name)`` is the table as read, repeats included; ``unique(name)``
    drops exact copies.  Where the data promises that rows equal on a key
    are copies, ``dropDuplicates`` on that key keeps the first row per key:
    its partial aggregate runs before the shuffle (a large group of copies
    leaves each map task as one row) and columns a query never reads are
    pruned from the scan.  Tables without such a key use ``distinct``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._raw: dict[str, DataFrame] = {}
        self.part_of: Sources | None = None  # the sources that these rows were chosen from

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_source(self.spark, self.root, name)
        return self._raw[name]

    def rows(self, name: str) -> int:
        """How many rows ``raw(name)`` has at most.

        For chosen rows it is the number they were chosen from, which a file
        tells without being read.
        """
        return (self.part_of or self).raw(name).count()

    def unique(self, name: str) -> DataFrame:
        spec = TABLES[name]
        df = self.raw(name)
        if spec.rows_unique:
            return df
        if spec.copies_by:
            return df.dropDuplicates(list(spec.copies_by))
        return df.distinct()

    def restrict(self, name: str, condition) -> Sources:
        """Keep only rows of ``name`` meeting ``condition`` (pushed into the scan).

        Valid before de-duplication when the condition reads columns that
        copies share, which holds for every column since copies are exact.
        """
        self._raw[name] = self.raw(name).where(condition)
        return self

    def with_tables(self, tables: Mapping[str, DataFrame]) -> Sources:
        """These sources with ``tables`` in place of the files of their names; the original stays as it is."""
        out = copy(self)
        out._raw = {**self._raw, **tables}
        return out

    def override(self, name: str, df: DataFrame) -> Sources:
        """Use ``df`` in place of the file for ``name`` (for built inputs)."""
        self._raw[name] = df
        return self
