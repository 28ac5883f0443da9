"""Stored tables that are reused only when complete and built from the same inputs.

Layout under a table's location::

    data-<version>/          Parquet written by one build
    _commits/<version>.json  written after the build's data is complete

A build writes a fresh ``data-<version>`` folder and only then creates its
commit file, which appears whole or not at all.  Readers take the newest commit whose
input fingerprint matches, so an interrupted build (data without a commit) is
never read, a restarted build starts over in a new folder, and a rebuild on
request replaces the served copy in one step: readers see the old complete
copy or the new one, never a mixture.  Older versions are left in place for
the operator's retention policy.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickertone.session import list_names, read_small_file, write_small_file


def latest_commit(spark: SparkSession, location: str, fingerprint: str) -> dict | None:
    """Manifest of the newest complete build of ``location`` with this fingerprint."""
    for name in reversed(list_names(spark, f"{location}/_commits")):
        if not name.endswith(".json"):
            continue
        try:
            manifest = json.loads(read_small_file(spark, f"{location}/_commits/{name}"))
        except json.JSONDecodeError:
            continue  # cut short by a stop; the build it stood for counts as unfinished
        if manifest.get("fingerprint") == fingerprint:
            return manifest
    return None


def stored_table(spark: SparkSession, location: str, build: Callable[[], DataFrame],
                 fingerprint: str, refresh: bool = False) -> DataFrame:
    """The stored table at ``location``, building and committing it when needed.

    The returned rows are always read back from storage.
    """
    if not refresh:
        manifest = latest_commit(spark, location, fingerprint)
        if manifest is not None:
            return spark.read.parquet(f"{location}/{manifest['data']}")
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"
    data = f"data-{version}"
    build().write.parquet(f"{location}/{data}")
    manifest = {"fingerprint": fingerprint, "data": data, "version": version}
    write_small_file(spark, f"{location}/_commits/{version}.json", json.dumps(manifest))
    return spark.read.parquet(f"{location}/{data}")
