"""Binary files that tasks write to, and read from, a folder shared by the cluster."""

from __future__ import annotations

import re
import uuid
from functools import lru_cache

from pyarrow import fs
from pyspark.sql import SparkSession

from tickertone.session import shared_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Address of a folder, not used before, below the cluster's shared folder."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/{purpose}-{uuid.uuid4().hex}"


@lru_cache(maxsize=16)
def _store(root: str) -> fs.FileSystem:
    return fs.FileSystem.from_uri(root)[0]


def _located(address: str) -> tuple[fs.FileSystem, str]:
    if re.match(r"file:/|/", address):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", address)
    scheme, host, path = re.match(r"(\w+)://([^/]*)(/.*)", address).groups()
    # Object stores count the bucket as part of the path, file systems don't.
    return _store(f"{scheme}://{host}/"), path if scheme in ("hdfs", "viewfs") else host + path


def write_file(folder: str, name: str, data: bytes) -> str:
    """Write ``data`` below ``folder`` under a name no other attempt uses; return its address.

    A task that is run again writes another file.  Readers go by the table of
    addresses that finished tasks returned, so left-overs are never read.
    """
    address = f"{folder}/{uuid.uuid4().hex[:12]}-{name}"
    store, path = _located(address)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        out.write(data)
    return address


def read_file(address: str, start: int = 0, length: int | None = None) -> bytes:
    """The bytes of a file, or of one range of it."""
    store, path = _located(address)
    with store.open_input_file(path) as source:
        source.seek(start)
        return source.read(length)


def file_size(address: str) -> int:
    store, path = _located(address)
    return store.get_file_info(path).size
