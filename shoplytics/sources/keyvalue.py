"""Serving results as key-value hashes (hash key -> field -> value).

Results are DataFrames of ``(hash_key, field, value)`` entries. ``publish_entries``
writes them from the executors, one client per partition, with absolute values
only, so a replayed write leaves the store unchanged. With ``replace`` the
listed hashes are rebuilt under staging keys and swapped in, so fields that
vanished from the result (an ad gone quiet) vanish from the store too.

The store is reached through a small client interface; ``redis_client`` builds
one for a Redis server when the ``redis`` package is installed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class HashClient(Protocol):
    def hset(self, key: str, mapping: dict[str, str]) -> object: ...
    def sadd(self, key: str, *members: str) -> object: ...
    def delete(self, key: str) -> object: ...
    def rename(self, src: str, dst: str) -> object: ...
    def close(self) -> object: ...


def redis_client(host: str, port: int = 6379, **kwargs) -> Callable[[], HashClient]:
    """A factory of Redis clients, for use on the executors."""
    def make() -> HashClient:
        import redis  # only needed where a Redis store is used
        return redis.Redis(host=host, port=port, decode_responses=True, **kwargs)
    return make


def _write_partition(rows: Iterable, make_client: Callable[[], HashClient],
                     key_map: dict[str, str], batch_size: int) -> None:
    client = make_client()
    try:
        pending: dict[str, dict[str, str]] = {}
        size = 0
        for row in rows:
            key = key_map.get(row["hash_key"], row["hash_key"])
            pending.setdefault(key, {})[row["field"]] = row["value"]
            size += 1
            if size >= batch_size:
                for k, mapping in pending.items():
                    client.hset(k, mapping=mapping)
                pending, size = {}, 0
        for k, mapping in pending.items():
            client.hset(k, mapping=mapping)
    finally:
        client.close()


def publish_entries(entries: DataFrame, make_client: Callable[[], HashClient],
                    replace: bool = False, batch_size: int = 500, hash_keys: Iterable[str] = ()) -> None:
    """Write ``(hash_key, field, value)`` entries to the store.

    Without ``replace`` fields are upserted. With it, every hash present in
    ``entries`` is rebuilt whole: written under a staging key, then renamed
    over the served key. Hashes named by ``hash_keys`` that have no entries left
    are removed. The distinct hash keys are listed on the driver; a result has a
    handful of them (one per day at most), not one per row.
    """
    key_map: dict[str, str] = {}
    if replace:
        token = uuid.uuid4().hex
        present = [r["hash_key"] for r in entries.select("hash_key").distinct().collect()]
        key_map = {k: f"{k}:staging:{token}" for k in present}
    rows = entries.select("hash_key", "field", F.col("value").cast("string").alias("value"))
    rows.foreachPartition(lambda it: _write_partition(it, make_client, key_map, batch_size))
    if replace:
        client = make_client()
        try:
            for served, staging in key_map.items():
                client.rename(staging, served)
            for gone in set(hash_keys) - set(key_map):
                client.delete(gone)
        finally:
            client.close()


def _add_members(rows: Iterable, make_client: Callable[[], HashClient], key: str, batch_size: int) -> None:
    client = make_client()
    try:
        pending: list[str] = []
        for row in rows:
            pending.append(row[0])
            if len(pending) >= batch_size:
                client.sadd(key, *pending)
                pending = []
        if pending:
            client.sadd(key, *pending)
    finally:
        client.close()


def publish_members(members: DataFrame, column: str, make_client: Callable[[], HashClient],
                    key: str = "blacklist", batch_size: int = 500) -> None:
    """Add the values of ``column`` to the set ``key`` (adding a member twice changes nothing)."""
    values = members.select(F.col(column).cast("string")).where(F.col(column).isNotNull())
    values.foreachPartition(lambda it: _add_members(it, make_client, key, batch_size))

