"""Deterministic identifiers that are stable across Spark retries and recomputation."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import concat, concat_ws, lit, sha1, translate, unhex


def stable_uuid(scope: str, name: Column) -> Column:
    """Return a name-based UUID (RFC 9562, version 5) for ``name`` within ``scope``.

    A random id would change on every task retry or job rerun, so the same row could be published
    under two ids. This id depends only on the arguments.
    """
    namespace = uuid.uuid5(uuid.NAMESPACE_URL, scope)
    digest = sha1(concat(unhex(lit(namespace.hex)), name.cast("string").cast("binary")))
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        concat(lit("5"), digest.substr(14, 3)),
        concat(variant, digest.substr(18, 3)),
        digest.substr(21, 12),
    )
