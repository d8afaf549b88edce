"""Row-level predicates and hashes over multiple columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.schema import UNKNOWN, Scd2Dimension

# Prefix, separator and suffix used to concatenate values before hashing.
FINGERPRINT_OPEN = "("
FINGERPRINT_SEPARATOR = ",|,"
FINGERPRINT_CLOSE = ")"


def any_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))


def missing_reason(columns: Sequence[str]) -> Column:
    """Build a message listing which of ``columns`` are null."""
    null_columns = F.concat_ws(
        ", ", *(F.when(F.isnull(name), name) for name in columns)
    )
    return F.concat(F.lit("missing "), null_columns)


def row_hash(columns: Sequence[str], null_safe: bool = False) -> Column:
    """Return the MD5 hash of the columns. Any null input gives null unless ``null_safe`` is set."""
    if null_safe:
        return F.md5(F.to_json(F.struct(*columns)))
    concatenated = F.concat_ws(FINGERPRINT_SEPARATOR, *columns)
    digest = F.md5(
        F.concat(F.lit(FINGERPRINT_OPEN), concatenated, F.lit(FINGERPRINT_CLOSE))
    )
    return F.when(~any_null(columns), digest)


def is_placeholder(dimension: Scd2Dimension) -> Column:
    """Return whether an SCD2 version is a placeholder for a late-arriving dimension member."""
    return F.expr(
        " AND ".join(f"{name} <=> '{UNKNOWN}'" for name in dimension.attributes)
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
