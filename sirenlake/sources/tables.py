"""Parquet tables with atomic writes that are safe to retry."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, left, length, lit
from pyspark.sql.types import StructType

from sirenlake import settings
from sirenlake.operators.keyed import get_latest_records
from sirenlake.operators.skew import has_small_input
from sirenlake.sources import filesystem
from sirenlake.sources.catalog import set_table_location
from sirenlake.sources.commits import Batch, Commit, VersionedOutput, Parts
from sirenlake.sources.workspace import materialize

_WRITE_VERSION_COLUMN = "_written_in"

# A DataFrame, or the path of a new Parquet folder that is moved into the table without being rewritten.
# Moved files have no write version, so in a keyed table their precedence depends only on ``order``.
Rows = DataFrame | str

# Keep pages small, as a key lookup reads at least one page per column. At most _MAX_RANGES key ranges are pushed down.
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": 1000,
    "parquet.dictionary.page.size": 16 * 1024,
}
_MAX_RANGES = 128


class Table(VersionedOutput):
    """A table that supports overwrites and appends."""

    max_parts = 16

    def __init__(self, spark: SparkSession, location: str, schema: str):
        super().__init__(spark, location)
        self._schema = StructType.fromDDL(schema)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self._scan(self._head().parts)

    def replace(self, rows: Rows, batch: Batch | None = None) -> None:
        """Atomically overwrite the table with the rows."""
        if not self.has_applied(batch):
            self._commit(self._head(), self._write(rows), batch)

    def append(self, rows: Rows, batch: Batch | None = None) -> None:
        """Append the rows to the table."""
        if not self.has_applied(batch):
            head = self._head()
            self._commit(head, self._compacted(head.parts | self._write(rows)), batch)

    def seed(self, df: DataFrame) -> None:
        """Load the initial rows if the table has never been written; otherwise do nothing."""
        if self.version == 0:
            self.replace(df)

    def truncate(self) -> None:
        """Remove all rows from the table."""
        self._commit(self._head(), {})

    def register(self, name: str) -> DataFrame:
        """Drop, recreate and return an external catalog table that tracks this table, including later writes."""
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; dropping it would delete its data"
            )
        self.spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})
        if (head := self._head()).name != name:
            self._commit(head._replace(name=name), head.parts)
        return catalog.createTable(
            name, self._folder(*self._head().parts), "parquet", self.read().schema
        )

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        folders = [self._folder(part) for part in parts]
        if not folders:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            )
            return self.spark.range(1).select(*null_columns).limit(0)
        return self.spark.read.schema(self._schema).parquet(*folders)

    def _write(self, rows: Rows) -> Parts:
        if isinstance(rows, str):
            return self._new_part(partial(filesystem.move, self.spark, rows))
        return self._new_part(self._writer(rows).parquet)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return filesystem.writer(df.to(self._schema))

    def _commit(self, head: Commit, parts: Parts, batch: Batch | None = None) -> None:
        """Commit the parts. A registered table is compacted into one folder and its catalog location is updated."""
        if head.name and len(parts) != 1:
            parts = self._write(self._merge(self._scan(parts)))
        super()._commit(head, parts, batch)
        if head.name and self.spark.catalog.tableExists(head.name):
            set_table_location(self.spark, head.name, self._folder(*parts))

    def _merge(self, df: DataFrame) -> DataFrame:
        return df

    def _compacted(self, parts: Parts) -> Parts:
        """Compact the newest parts into one when there are more than ``max_parts``.

        An older part is included only once the combined size of the newer parts reaches its own, so small
        batches do not trigger a rewrite of a large table.
        """
        if len(parts) <= self.max_parts:
            return parts
        names, sizes = list(parts), list(parts.values())
        start = next(
            (i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        return dict(zip(names[:start], sizes)) | self._write(
            self._merge(self._scan(names[start:]))
        )


class KeyedTable(Table):
    """A merge-on-read table with one row per key, where upsert cost scales with batch size rather than table size.

    Rows are deduplicated by keeping the whole row with the greatest ``order`` for each key, with ties going to
    the latest write. Columns listed in ``totals`` are summed instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        totals: Sequence[str] = (),
    ):
        super().__init__(spark, location, f"{schema}, {_WRITE_VERSION_COLUMN} bigint")
        self.keys = list(keys)
        self.order = list(order)
        self.totals = list(totals)

    def upsert(self, rows: Rows, batch: Batch | None = None) -> None:
        """Insert or update rows by key. Keys must be unique within ``rows``."""
        self.append(rows, batch)

    def read(self) -> DataFrame:
        """Return the current row for each key.

        As long as the upserts are small enough to broadcast, the oldest part is neither shuffled nor sorted.
        """
        parts = self._head().parts
        names = list(parts)
        base, deltas = names[:1], names[1:]
        if not deltas or sum(map(parts.get, deltas)) > min(
            parts[names[0]], settings.get_max_broadcast_bytes(self.spark) / 8
        ):
            return self._winners(names)
        upserted_keys_df = self._scan(deltas).select(*self.keys)
        upserted_df = (
            self.read_keys(upserted_keys_df)
            if self.order or self.totals
            else self._winners(deltas)
        )
        return upserted_df.unionByName(
            self._winners(base).join(upserted_keys_df, self.keys, "left_anti")
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``."""
        candidates_df = self._candidates(keys_df)
        matched_df = candidates_df.join(
            keys_df.select(*self.keys), self.keys, "left_semi"
        ).select(*candidates_df.columns)
        return self._merge(matched_df).drop(_WRITE_VERSION_COLUMN)

    def _candidates(self, keys_df: DataFrame) -> DataFrame:
        return self._scan(self._head().parts)

    def _winners(self, parts: Sequence[str]) -> DataFrame:
        df = self._scan(parts)
        return (self._merge(df) if len(parts) > 1 else df).drop(_WRITE_VERSION_COLUMN)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return super()._writer(
            df.withColumn(_WRITE_VERSION_COLUMN, lit(self._known.version + 1))
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return get_latest_records(
            df, self.keys, [*self.order, _WRITE_VERSION_COLUMN], self.totals
        )


class SortedTable(KeyedTable):
    """A table sorted by a single string key, so that lookups read only the Parquet pages around the requested keys.

    Large key sets are grouped by prefix and pushed down as range filters. Sequential IDs that are active at the
    same time form narrow ranges, so older data is skipped however large the table grows.
    """

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            super()
            ._writer(df.sortWithinPartitions(*self.keys))
            .options(**_SMALL_PAGE_OPTIONS)
        )

    def _candidates(self, keys_df: DataFrame) -> DataFrame:
        table_df = super()._candidates(keys_df)
        key = col(*self.keys)
        if has_small_input(table_df):
            return table_df
        non_null_keys_df = materialize(keys_df.select(key).dropna())
        suffix_length = 0
        while True:
            ranges_df = non_null_keys_df.groupBy(
                left(key, length(key) - suffix_length)
            ).agg(F.min(key), F.max(key))
            if len(ranges := ranges_df.take(_MAX_RANGES + 1)) <= _MAX_RANGES:
                return table_df.filter(
                    reduce(
                        or_,
                        (key.between(low, high) for _, low, high in ranges),
                        lit(False),
                    )
                )
            suffix_length = 2 * suffix_length + 1
