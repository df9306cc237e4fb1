"""Last-write-wins sinks: key-value stores and document indexes.

Writing rows one by one in arrival order leaves, per key, the row with the
greatest arrival position.  The jobs compute that final state first with a
grouped ``max_by`` (partial aggregation, so a hot key costs nothing extra)
and then write one entry per key from every partition through a client
made once per task.  Writing the same final state again changes nothing,
so a re-run or a retried task is harmless.

Clients are plain objects made by a factory on the executors.  The
folder-backed clients here add one file per task to a folder that all
executors share, and of a key's entries the newest counts; a Redis or
Elasticsearch client with the same ``set``/``bulk`` calls plugs in the
same way.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.sinks.task_file import TaskFile


def latest_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the greatest ``order`` for every ``key`` (as a final upsert state)."""
    cols = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    return best.select(key, *[F.col(f"_last.{c}").alias(c) for c in cols])


class FolderKeyValueStore:
    """``SET key value`` into a shared folder.

    Entries are only ever added, so a repeated task or run does no harm;
    readers take each key's newest entry.
    """

    def __init__(self, root: str) -> None:
        self.file = TaskFile(root, f"{uuid.uuid4().hex}.jsonl")

    def set(self, key: str, value: str) -> None:
        self.file.write({"key": key, "value": value})

    def close(self) -> None:
        self.file.close()


class FolderDocumentIndex:
    """A document index in a shared folder: ``bulk`` adds documents, of which the newest with an id counts."""

    def __init__(self, root: str) -> None:
        self.file = TaskFile(root, f"{uuid.uuid4().hex}.jsonl")

    def bulk(self, docs: list[tuple[str, str]]) -> None:
        for doc_id, body in docs:
            self.file.write({"id": doc_id, "doc": body})

    def close(self) -> None:
        self.file.close()


def upsert_key_values(df: DataFrame, key: str, value_json: str, client_factory: Callable[[], object]) -> None:
    """Write ``key`` -> ``value_json`` for every row; one client per task, always closed."""

    def write(rows: Iterable) -> None:
        client = client_factory()
        try:
            for row in rows:
                client.set(row[key], row[value_json])
        finally:
            client.close()

    df.select(key, value_json).foreachPartition(write)


def index_documents(df: DataFrame, doc_id: str, body_json: str, client_factory: Callable[[], object], bulk_size: int = 500) -> None:
    """Send documents in bulk requests of ``bulk_size`` per task; one client per task."""

    def write(rows: Iterable) -> None:
        client = client_factory()
        batch: list[tuple[str, str]] = []
        try:
            for row in rows:
                batch.append((row[doc_id], row[body_json]))
                if len(batch) >= bulk_size:
                    client.bulk(batch)
                    batch = []
            if batch:
                client.bulk(batch)
        finally:
            client.close()

    df.select(doc_id, body_json).foreachPartition(write)


def redis_client_factory(host: str, port: int = 6379, db: int = 0, hash_name: str | None = None):
    """Factory of Redis clients (``SET``, or ``HSET`` under ``hash_name``); needs the redis package."""

    def make():
        import redis

        conn = redis.Redis(host=host, port=port, db=db)

        class _Client:
            def set(self, key, value):
                if hash_name:
                    conn.hset(hash_name, key, value)
                else:
                    conn.set(key, value)

            def close(self):
                conn.close()

        return _Client()

    return make
