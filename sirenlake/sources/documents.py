"""A bucket of JSON array documents, each stored as a plain file addressable by its key.

    <bucket>/10%2F05%2F2022.json    one file for the key 10/05/2022, regardless of size; see :func:`document_name`
    <bucket>/_index/, _claims/      managed documents and their call counts; not needed by external readers

Writes are atomic per document, not per bucket. The library never deletes files from a bucket, so a document with no
remaining calls is rewritten as an empty array and excluded from listings. Keys are recorded in ``_claims`` before
they are written, so the next run can likewise empty any documents orphaned by an interrupted run. Files added by
other tools are left untouched.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    substr,
    when,
)

from sirenlake.functions.records import (
    record_to_call_columns,
    record_json,
    parse_records,
    remove_line_breaks,
)
from sirenlake.operators.skew import join_lookup
from sirenlake.schema import RECORD_FIELDS
from sirenlake.sources.commits import Batch
from sirenlake.sources.objects import (
    ObjectLayout,
    ObjectStore,
    as_name,
    parse_object_keys,
    name_of,
)
from sirenlake.sources.tables import Table
from sirenlake.sources.workspace import materialize, scratch_scope

_SUFFIX = ".json"
_JSON_ARRAY = ObjectLayout(b"[", b",", b"]")
# Quotes inside JSON strings are escaped, so this byte sequence occurs only between records.
_RECORD_BOUNDARY = f',{{"{next(iter(RECORD_FIELDS.values()))}":'.encode()


class MissingDocumentError(LookupError):
    """Raised when a bucket has no document for the given key."""


def document_name(*key_parts: str) -> str:
    """Return a document's path relative to its bucket: the percent-encoded key parts plus ``.json``."""
    return "/".join(map(name_of, key_parts)) + _SUFFIX


class DocumentBucket:
    """Calls stored as JSON array documents, grouped by one or more string key columns.

    The read methods take a ``key_filter``: one document's key values, a DataFrame of keys, or None for all documents.
    """

    def __init__(
        self, spark: SparkSession, location: str, keys: Sequence[str] = ("call_date",)
    ):
        self.keys = list(keys)
        self._store = ObjectStore(spark, location)
        self._index = Table(
            spark,
            f"{location}/_index",
            "name string, n_items bigint, size_bytes bigint",
        )
        self._claims = Table(spark, f"{location}/_claims", "name string, count bigint")

    @property
    def version(self) -> int:
        """The number of committed writes so far."""
        return self._index.version

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed to the bucket."""
        return self._index.has_applied(batch)

    def replace(self, calls_df: DataFrame) -> None:
        """Overwrite the bucket's contents with ``calls_df``, which must include the key columns and is read twice."""
        has_prior_writes = self._claims.version > 0
        claimed_df = self._claims.read().select("name")
        previous_df = (
            self._live().select("name").unionByName(claimed_df).distinct()
            if has_prior_writes
            else None
        )
        self._claims.append(self._names(calls_df))
        self._rewrite(previous_df, calls_df, counts=self._claims.read())
        self._claims.truncate()

    def update(
        self,
        changed_keys_df: DataFrame,
        calls_df: DataFrame,
        batch: Batch | None = None,
    ) -> None:
        """Rewrite only the documents whose keys are in ``changed_keys_df``, using the records in ``calls_df``.

        ``changed_keys_df`` is read several times. ``calls_df`` may read from the documents being rewritten.
        """
        if not self.has_applied(batch):
            names_df = self._names(changed_keys_df).select("name")
            claimed_df = (
                self._claims.read().select("name").unionByName(names_df).distinct()
            )
            self._claims.replace(claimed_df.withColumn("count", lit(None)))
            self._rewrite(
                names_df,
                materialize(
                    join_lookup(calls_df, changed_keys_df, self.keys, "left_semi")
                ),
                batch,
            )

    def listing(self) -> DataFrame:
        """Return each document's keys, ``n_calls`` and ``size_bytes``, based on a file system listing."""
        stored_df = self._store.listing().join(self._live().drop("size_bytes"), "name")
        return stored_df.select(
            *self._key_columns(), col("n_items").alias("n_calls"), "size_bytes"
        )

    def contents(self) -> DataFrame:
        """Return each document's keys and ``n_calls``, reading only the index."""
        return self._live().select(
            *self._key_columns(), col("n_items").alias("n_calls")
        )

    def read_text(
        self, key_filter: Sequence[str] | DataFrame | None = None
    ) -> DataFrame:
        """Return keys, ``size_bytes`` and ``body`` (line breaks removed) per ``segment`` of the matching documents."""
        entries_df = self._entries(key_filter).select(
            *self._key_columns(), "name", "size_bytes"
        )
        body = remove_line_breaks(col("content").cast("string"))
        return self._store.read(entries_df, _RECORD_BOUNDARY).select(
            *self.keys, "size_bytes", "segment", body.alias("body")
        )

    def read_calls(
        self,
        key_filter: Sequence[str] | DataFrame | None = None,
        with_size: bool = False,
    ) -> DataFrame:
        """Parse the matching documents into key and call columns, optionally with each document's ``size_bytes``."""
        # Each segment contains complete records, preceded by "[" or "," and optionally followed by "]".
        body = col("body")
        json_array = concat(
            lit("["), substr(body, lit(2)), when(body.endswith("]"), "").otherwise("]")
        )
        records_df = self.read_text(key_filter).withColumn(
            "record", explode(parse_records(json_array))
        )
        return records_df.select(
            *self.keys,
            *record_to_call_columns(col("record")),
            *(["size_bytes"] if with_size else []),
        )

    def download(self, key: Sequence[str]) -> Iterator[str]:
        """Stream one document's text to the driver, one segment at a time."""
        return (
            row.body for row in self.read_text(key).orderBy("segment").toLocalIterator()
        )

    def unused_paths(self) -> Iterator[str]:
        """Yield the paths of empty documents and stale index and claims data, for a retention policy to expire."""
        empty_docs_df = (
            self._index.read()
            .filter(col("n_items") == 0)
            .join(self._store.listing(), "name", "left_semi")
        )
        yield from (
            f"{self._store.location}/{row.name}"
            for row in empty_docs_df.toLocalIterator()
        )
        yield from self._index.unused_paths()
        yield from self._claims.unused_paths()

    def _name(self) -> Column:
        return concat(concat_ws("/", *map(as_name, self.keys)), lit(_SUFFIX)).alias(
            "name"
        )

    def _names(self, df: DataFrame) -> DataFrame:
        """Return the document ``name`` and row ``count`` for each distinct key in ``df``."""
        return df.groupBy(*self.keys).count().select(self._name(), "count")

    def _key_columns(self) -> list[Column]:
        key_parts = parse_object_keys(
            left("name", length("name") - len(_SUFFIX)), len(self.keys)
        )
        return [key_parts[i].alias(key) for i, key in enumerate(self.keys)]

    def _live(self) -> DataFrame:
        return self._index.read().filter(col("n_items") > 0)

    def _entries(self, key_filter: Sequence[str] | DataFrame | None) -> DataFrame:
        if key_filter is None:
            return self._live()
        if isinstance(key_filter, DataFrame):
            return self._live().join(self._names(key_filter), "name", "left_semi")
        entry_df = self._live().filter(col("name") == document_name(*key_filter))
        if entry_df.isEmpty():
            raise MissingDocumentError(f"no document under {', '.join(key_filter)}")
        return entry_df

    def _rewrite(
        self,
        stale_df: DataFrame | None,
        calls_df: DataFrame,
        batch: Batch | None = None,
        counts: DataFrame | None = None,
    ) -> None:
        """Write the documents for ``calls_df``, empty any others in ``stale_df``, and record both in the index."""
        with scratch_scope():
            records_df = calls_df.select(self._name(), record_json().alias("item"))
            index_df = self._store.write(
                records_df, _JSON_ARRAY, order=["item"], counts=counts
            )
            if stale_df is not None:
                empty_docs_df = stale_df.join(index_df, "name", "left_anti").withColumn(
                    "item", lit("")
                )
                index_df = index_df.unionByName(
                    self._store.write(empty_docs_df, _JSON_ARRAY).withColumn(
                        "n_items", lit(0)
                    )
                )
                index_df = index_df.unionByName(
                    self._index.read().join(index_df, "name", "left_anti")
                )
            self._index.replace(index_df, batch)
