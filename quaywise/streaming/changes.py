"""Stored changes that readers merge, kept few by taking earlier ones in.

A micro-batch is added as it is, so a small batch writes few rows however large the table
has grown. To keep reading cheap, a batch takes earlier ones in when it is added: going
back from the newest, every release that is not over twice as large as what has been
gathered so far is merged with it. Sizes then at least double from one release to the one
before, so there are few of them, and a row is rewritten about once per doubling of the table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from quaywise.sinks.releases import Releases


def gather_changes(releases: Releases, name: str, path: str,
                   merge: Callable[[DataFrame], DataFrame]) -> tuple[str, list[int]]:
    """Merge the rows written to ``path`` with the latest releases of table ``name``.

    Returns the folder to publish and the releases that it replaces.
    """
    gathered = releases.spark.read.parquet(path)
    schema, size, taken = gathered.schema, gathered.count(), []
    for release in reversed(releases.seen(name)):
        earlier = releases.rows(name, schema, release)
        count = earlier.count()
        if count > 2 * size:
            break
        taken.append(release)
        gathered, size = gathered.unionByName(earlier), size + count
    return (releases.write(name, merge(gathered)) if taken else path), taken
