"""Test doubles for external services that the tests must not start."""

import json
import uuid
from collections.abc import Callable
from pathlib import Path

import pytest

from tidemark.sources.online_store import RedisOnlineStore
from tidemark.streaming import fanout


def make_fake_server_store(folder: Path) -> RedisOnlineStore:
    """Create an online store backed by a fake Redis client that saves each hash to a file."""
    folder.mkdir(exist_ok=True)

    class FakeRedisClient:
        def pipeline(self, transaction):
            self.replies = []
            return self

        def hgetall(self, key):
            path = folder / key.encode().hex()
            self.replies.append(json.loads(path.read_text()) if path.exists() else {})

        def hset(self, key, mapping):
            self.hgetall(key)
            (folder / key.encode().hex()).write_text(
                json.dumps(self.replies[-1] | mapping)
            )

        def execute(self):
            assert len(self.replies) <= 2
            return self.replies

        def close(self):
            pass

    return RedisOnlineStore(FakeRedisClient, keys_per_round_trip=2)


def capture_console_output(
    folder: Path, monkeypatch: pytest.MonkeyPatch
) -> Callable[[], list[str]]:
    """Redirect the console sink's task output to files and return a function that reads all lines, sorted."""
    folder.mkdir()

    def print_to_file(text, end, flush):
        (folder / uuid.uuid4().hex).write_text(text + end)

    monkeypatch.setattr(fanout, "print", print_to_file, raising=False)
    return lambda: sorted(
        line for path in folder.iterdir() for line in path.read_text().splitlines()
    )
