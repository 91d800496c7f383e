"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearpulse.operators.ordering import running_max, with_running_aggregates
from gearpulse.workspace import materialize, materialize_and_measure

MAX_BROADCAST_BYTES = 128 * 2**20
ROWS_PER_SALT = 2_000_000

# Caps the broadcast list of salted keys. Any key beyond the cap holds under 1/100,000 of the rows.
MAX_SALTED_KEYS = 100_000


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, with partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must have at most one row per join key.

    The lookup table is materialized and its size estimated. If small enough, it is broadcast to
    avoid shuffling ``rows``. Otherwise both sides are shuffled, and every key with more than
    ``rows_per_salt`` rows, including null, is salted in proportion to its row count. ``how`` must
    be ``left`` or ``inner``.
    """
    lookup, size_bytes = materialize_and_measure(
        lookup, F.sum(_estimate_row_bytes(lookup))
    )
    if size_bytes <= max_broadcast_bytes:
        return rows.join(F.broadcast(lookup), list(keys), how)
    return _salted_join(rows, lookup, keys, how, rows_per_salt)


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate an upper bound on a row's size in a hash table, in bytes."""
    return F.octet_length(F.to_json(F.struct(*df.columns))) + 8 * (len(df.columns) + 4)


def _salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    rows_per_salt: int,
) -> DataFrame:
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    hot_keys = materialize(
        rows.groupBy(key_hash)
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias("_salt"))

    n_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = with_salt(rows, F.pmod(F.xxhash64(*rows.columns), n_salts))
    replicated_lookup = with_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_rows.join(
        replicated_lookup.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def as_of_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    version_order: Sequence[str],
) -> DataFrame:
    """Join each row to the version of its ``key`` that was effective at ``time_col``.

    ``version_order`` starts with the effective-from timestamp; further columns break ties. Rows
    with no key, timestamp or matching version get nulls. Rows and versions are unioned into one
    timeline per key and the latest version is forward-filled, so the cost is that of a sort even
    when a key has many rows and many versions.
    """
    version_cols = [
        *version_order,
        *(c for c in versions.columns if c not in (key, *version_order)),
    ]
    version_events = versions.dropna(subset=[key, version_order[0]]).select(
        key,
        F.struct(*version_cols).alias("_version"),
        F.col(version_order[0]).alias(time_col),
        F.lit(False).alias("_is_row"),
        F.hash(*version_order).alias("_spread"),
    )
    row_events = rows.withColumns(
        {"_is_row": F.lit(True), "_spread": F.hash(*rows.columns)}
    )
    timeline = with_running_aggregates(
        row_events.unionByName(version_events, allowMissingColumns=True),
        group=[key],
        order=[time_col, "_is_row", "_spread"],
        columns={"_in_force": running_max("_version")},
    )
    return timeline.filter("_is_row").select(*rows.columns, "_in_force.*")
