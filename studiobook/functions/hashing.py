"""The seeded hash that decides splits and negative sampling.

``h(tag, keys...)`` joins the seed, the tag and the keys (integers in decimal,
text as is) with ``|``, takes the MD5 of the UTF-8 bytes and reads its first
eight hex digits as an unsigned integer.  It depends only on the row itself,
never on partitioning or row order, and any engine can recompute it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def seeded_hash(tag: str, *keys, seed: int = DEFAULT_SEED) -> Column:
    parts = [F.lit(str(seed)), F.lit(tag)]
    parts += [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws("|", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def seeded_hash_value(tag: str, *keys, seed: int = DEFAULT_SEED) -> int:
    """The same hash computed in plain Python, for checks and small fixtures."""
    text = "|".join([str(seed), tag, *[str(k) for k in keys]])
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)
