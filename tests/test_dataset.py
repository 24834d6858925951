"""The training table holds decoded pixels, and building it again replaces it as a whole."""

from __future__ import annotations

import os
import struct
import tempfile
import zlib

import pytest
from moodlake.sources.tables import read_current, write_version


def png(rows):
    """A PNG file of rows of (red, green, blue) pixels."""
    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    lines = b"".join(b"\0" + bytes(value for pixel in row for value in pixel) for row in rows)
    header = struct.pack(">IIBBBBB", len(rows[0]), len(rows), 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(lines)) + chunk(b"IEND", b"")


def save(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(data)


def test_a_version_counts_once_it_is_complete(spark):
    path = f"{tempfile.mkdtemp(prefix='versions-')}/table"
    with pytest.raises(FileNotFoundError):
        read_current(spark, path)
    write_version(spark.range(3), path)
    write_version(read_current(spark, path).union(spark.range(2)), path)
    assert read_current(spark, path).count() == 5
    os.remove(f"{path}/version=2/_SUCCESS")
    assert read_current(spark, path).count() == 3
    write_version(spark.range(9), path)
    assert read_current(spark, path).count() == 9
