"""CSV months to Parquet and inferred CSV alignment on small made-up files."""

from __future__ import annotations

import gzip
import os
import uuid

import pytest
from farebox.sources.schemas import YELLOW_RAW

HEADER = ",".join(f.name for f in YELLOW_RAW.fields)


def _row(pickup: str, fare: str = "10.5") -> str:
    # One made-up yellow trip in file order; empty fields are NULL.
    return ",".join(["2", pickup, pickup, "1", "1.2", "1", "N", "48", "50", "1", fare,
                     "0.5", "0.5", "2.0", "0.0", "0.3", "13.8", ""])


def _write_gz(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    with gzip.open(path, "wt") as f:
        f.write("\n".join(lines) + "\n")


def test_ship_package_uses_a_local_archive_for_a_remote_checkpoint_folder(monkeypatch):
    """The archive handed to Spark is a real local file, whatever store the
    checkpoint folder is in."""
    added, settings = [], {}

    class FakeContext:
        master = "spark://cluster"

        def getCheckpointDir(self):
            return "s3a://bucket/checkpoints"

        def addPyFile(self, path):
            added.append(path)

    class FakeSession:
        sparkContext = FakeContext()

        class conf:
            get = staticmethod(lambda key, default=None: settings.get(key, default))
            set = staticmethod(settings.__setitem__)

    from farebox.session import ship_package

    ship_package(FakeSession())
    ship_package(FakeSession())
    assert len(added) == 1
    assert os.path.isabs(added[0]) and os.path.getsize(added[0]) > 0
    assert not os.path.exists("s3a:")
