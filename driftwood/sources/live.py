"""Live document collections as a Spark data source.

A live collection is read as an append-only log whose offset is the exact
document count: the first micro-batch is the whole collection, later ones the
documents appended since.  Each micro-batch is split into position ranges that
executors read in parallel, one client per task; documents arrive as canonical
Extended JSON text and are shaped by the same jobs as exported collections.
Writes replace documents with the same ``_id`` and insert the others.

The database client is created from options: ``uri``, ``database``,
``collection`` and an optional ``client`` naming a factory
(``package.module:function``) that takes the options and returns an object with
``count()``, ``read(start, end)`` (Extended JSON texts in natural order),
``replace_by_id(documents)`` and ``insert(documents)``.  Without a factory, the
`pymongo` driver is imported on first use.

Register with ``spark.dataSource.register(DocumentCollectionSource)`` and use
format ``document-collection``.
"""

from __future__ import annotations

import importlib
import itertools
import json
import sys
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    DataSourceStreamWriter,
    DataSourceWriter,
    InputPartition,
    WriterCommitMessage,
)

# Ship this module by value, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RAW_SCHEMA = "position bigint, value string"

# Upper bound on the documents one task reads.
DEFAULT_PARTITION_SIZE = 100_000

# Documents that a task sends to the database at a time.
WRITE_BATCH = 1_000


class ShrinkingCollectionError(RuntimeError):
    """The document count fell between polls: the collection is not append-only."""


def check_options(options: dict, needs_schema: bool = False, schema=None) -> dict:
    """The connection options, or an error naming the first one missing."""
    if needs_schema and schema is None:
        raise ValueError("Table schema is not provided: reading a collection needs a declared schema")
    for key in ("uri", "database"):
        if not options.get(key):
            raise ValueError(f"{key} must be specified")
    collection = options.get("path") or options.get("collection_name")
    if not collection:
        raise ValueError("collection must be specified (as the load or start path)")
    return {"uri": options["uri"], "database": options["database"], "collection": collection,
            "client": options.get("client"), "options": dict(options),
            "partition_size": int(options.get("partitionSize", DEFAULT_PARTITION_SIZE))}


class _DriverClient:
    """Client over the `pymongo` driver, imported lazily."""

    def __init__(self, conn: dict):
        try:
            pymongo = importlib.import_module("pymongo")
            json_util = importlib.import_module("bson.json_util")
        except ImportError as e:
            raise ImportError("reading a live collection needs the 'pymongo' package") from e
        self._json_util = json_util
        self._client = pymongo.MongoClient(conn["uri"])
        self._coll = self._client[conn["database"]][conn["collection"]]

    def count(self) -> int:
        return self._coll.count_documents({})

    def read(self, start: int, end: int):
        opts = self._json_util.CANONICAL_JSON_OPTIONS
        cursor = self._coll.find({}, skip=start, limit=end - start, sort=[("$natural", 1)])
        try:
            for doc in cursor:
                yield self._json_util.dumps(doc, json_options=opts)
        finally:
            cursor.close()

    def replace_by_id(self, documents: list[str]) -> None:
        pymongo = importlib.import_module("pymongo")
        docs = [self._json_util.loads(d) for d in documents]
        if docs:
            self._coll.bulk_write([pymongo.ReplaceOne({"_id": d["_id"]}, d, upsert=True) for d in docs])

    def insert(self, documents: list[str]) -> None:
        docs = [self._json_util.loads(d) for d in documents]
        if docs:
            self._coll.insert_many(docs)


def make_client(conn: dict):
    if callable(conn.get("factory")):
        return conn["factory"](conn)
    factory = conn.get("client")
    if factory:
        module, _, name = factory.partition(":")
        return getattr(importlib.import_module(module), name)(conn)
    return _DriverClient(conn)


@dataclass
class PositionRange(InputPartition):
    start: int
    end: int


def position_ranges(start: int, end: int, size: int) -> list[PositionRange]:
    """[start, end) split into ranges of at most ``size`` positions; none when empty."""
    if end < start:
        raise ShrinkingCollectionError(f"position range [{start}, {end}) runs backwards")
    return [PositionRange(s, min(s + size, end)) for s in range(start, end, size)]


class CollectionStreamReader(DataSourceStreamReader):
    """Count offsets: each poll takes the exact count; a smaller count is an error."""

    def __init__(self, conn: dict):
        self.conn = conn
        self.last_count: int | None = None

    def initialOffset(self) -> dict:
        return {"count": 0}

    def latestOffset(self) -> dict:
        count = make_client(self.conn).count()
        if self.last_count is not None and count < self.last_count:
            raise ShrinkingCollectionError(
                f"collection {self.conn['database']}.{self.conn['collection']} shrank from "
                f"{self.last_count} to {count} documents; it is not append-only")
        self.last_count = count
        return {"count": count}

    def partitions(self, start: dict, end: dict) -> list[PositionRange]:
        if end["count"] < start["count"]:
            raise ShrinkingCollectionError(
                f"collection {self.conn['database']}.{self.conn['collection']} shrank from "
                f"{start['count']} to {end['count']} documents; it is not append-only")
        return position_ranges(start["count"], end["count"], self.conn["partition_size"])

    def read(self, partition: PositionRange):
        client = make_client(self.conn)
        for i, text in enumerate(client.read(partition.start, partition.end)):
            yield (partition.start + i, text)

    def commit(self, end: dict) -> None:
        pass


class CollectionRangeReader(DataSourceReader):
    """A batch read of positions [start, end); ``start`` absent means 0, ``end`` absent the count."""

    def __init__(self, conn: dict, options: dict):
        self.conn = conn
        self.start = int(options.get("start", 0))
        self.end = int(options["end"]) if options.get("end") is not None else None

    def partitions(self) -> list[PositionRange]:
        end = self.end if self.end is not None else make_client(self.conn).count()
        return position_ranges(self.start, end, self.conn["partition_size"])

    def read(self, partition: PositionRange):
        return CollectionStreamReader.read(self, partition)


@dataclass
class WriteCounts(WriterCommitMessage):
    replaced: int
    inserted: int


class CollectionWriter(DataSourceWriter):
    """Writes rows of Extended JSON documents (column ``value``): replace by ``_id``, else insert.

    Documents whose ``_id`` is absent or null are inserted without one.
    """

    def __init__(self, conn: dict):
        self.conn = conn

    def write(self, iterator) -> WriteCounts:
        client = make_client(self.conn)
        replaced = inserted = 0
        rows = iter(iterator)
        while batch := [row["value"] for row in itertools.islice(rows, WRITE_BATCH)]:
            with_id, without_id = [], []
            for text in batch:
                doc = json.loads(text)
                if doc.get("_id") is not None:
                    with_id.append(text)
                elif "_id" in doc:
                    # A null _id is left to the database to assign, as for an absent one.
                    del doc["_id"]
                    without_id.append(json.dumps(doc, ensure_ascii=False))
                else:
                    without_id.append(text)
            if with_id:
                client.replace_by_id(with_id)
            if without_id:
                client.insert(without_id)
            replaced, inserted = replaced + len(with_id), inserted + len(without_id)
        return WriteCounts(replaced, inserted)


class CollectionStreamWriter(CollectionWriter, DataSourceStreamWriter):
    """Writes each micro-batch as ``CollectionWriter`` does, at least once.

    Where a micro-batch can hold several versions of an ``_id``, use ``live_sync.collection_writer``, which
    keeps the latest.
    """

    def commit(self, messages: list, batchId: int) -> None:
        """Nothing is left to do: documents are stored as they are written."""

    def abort(self, messages: list, batchId: int) -> None:
        """Documents already written stay, and are replaced when the batch runs again."""


class DocumentCollectionSource(DataSource):
    """Format ``document-collection``: a live collection as raw Extended JSON documents.

    Subclasses may set ``client_factory`` to a callable taking the connection
    options, to reach a collection through another client.
    """

    client_factory = None

    @classmethod
    def name(cls) -> str:
        return "document-collection"

    def schema(self) -> str:
        return RAW_SCHEMA

    def _conn(self) -> dict:
        conn = check_options(self.options)
        conn["factory"] = type(self).client_factory
        return conn

    def streamReader(self, schema) -> CollectionStreamReader:
        return CollectionStreamReader(self._conn())

    def reader(self, schema) -> CollectionRangeReader:
        return CollectionRangeReader(self._conn(), self.options)

    def writer(self, schema, overwrite: bool) -> CollectionWriter:
        return CollectionWriter(self._conn())

    def streamWriter(self, schema, overwrite: bool) -> CollectionStreamWriter:
        return CollectionStreamWriter(self._conn())
