"""Clients of a live key-value store that holds the allow-list.

A lookup operator creates one client per task from a picklable factory and asks
for the values of a whole batch of keys at once (``mget``).  A client returns
None for a missing key and for keys that do not hold a string.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol


class StoreClient(Protocol):
    def mget(self, keys: Sequence[str]) -> list[str | None]: ...

    def close(self) -> None: ...


StoreClientFactory = Callable[[], StoreClient]


class RedisClient:
    """A Redis connection; ``MGET`` answers nil for missing and non-string keys."""

    def __init__(self, host: str, port: int, db: int = 0, timeout: float = 30.0):
        import redis

        self._conn = redis.Redis(host=host, port=port, db=db, socket_timeout=timeout)

    def mget(self, keys: Sequence[str]) -> list[str | None]:
        values = self._conn.mget(list(keys)) if keys else []
        return [None if v is None else v.decode("utf-8", "replace") for v in values]

    def close(self) -> None:
        self._conn.close()


class RedisClientFactory:
    """Picklable factory of ``RedisClient``; the redis package is needed on executors."""

    def __init__(self, host: str, port: int, db: int = 0):
        self.host, self.port, self.db = host, port, db

    def __call__(self) -> RedisClient:
        return RedisClient(self.host, self.port, self.db)
