"""Repeatable uniform draws from a key, for splits and samples without shuffles.

The draw is the first 32 bits of ``md5("<seed>:<key>")`` divided by 2^32, so any
engine with md5 reproduces it and reruns give the same rows on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def uniform(*keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """A value in [0, 1) determined by ``seed`` and the key columns."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    key = F.concat_ws("|", *[c.cast("string") for c in cols]) if len(cols) > 1 else cols[0].cast("string")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)
