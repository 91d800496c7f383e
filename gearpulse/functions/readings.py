"""Channel definitions, validity checks, class labels and alert rules for vibration readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight accelerometers on a gearbox.
CHANNELS = ("an3", "an4", "an5", "an6", "an7", "an8", "an9", "an10")

# Class names. Models encode them as 0 and 1 respectively, regardless of class frequency.
HEALTHY = "HEALTHY"
DAMAGED = "DAMAGED"

# Damage increases this channel's spread the most; amplitudes above the threshold are flagged.
ALERT_CHANNEL = "an9"
ALERT_LEVEL = 5.0

# Minimum number of flagged readings to alert a crew, since a single one may be a transient spike.
MIN_FLAGS = 2


def is_finite(*col_names: str) -> Column:
    """Return true if none of the given columns is null, NaN or infinite; never null.

    Spark sorts NaN above infinity. The check uses the absolute value because cached batches are
    pruned using min/max statistics that exclude NaN, so a negated plain range predicate would miss
    rows.
    """
    predicates = (
        f"`{name}` IS NOT NULL AND abs(`{name}`) < double('inf')" for name in col_names
    )
    return F.expr(" AND ".join(predicates))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null so that aggregates ignore them."""
    return F.when(is_finite(col_name), F.col(col_name))


def has_all_channels() -> Column:
    """Return true if every channel is finite, as required for model scoring."""
    return is_finite(*CHANNELS)


def has_asset() -> Column:
    """Return true if the reading has a non-null turbine id (``asset_id``)."""
    return F.isnotnull("asset_id")


def has_time() -> Column:
    """Return true if the reading has a non-null timestamp."""
    return F.isnotnull("ts")


def is_usable() -> Column:
    """Return true if the reading has the asset id, timestamp and channels needed for monitoring."""
    return has_asset() & has_time() & has_all_channels()


def has_label() -> Column:
    """Return true if ``reading_type`` is one of the two class names."""
    return F.isnotnull(encode_label())


def amplitude() -> Column:
    """Return the absolute value of the alert channel, the baseline damage score."""
    return F.abs(ALERT_CHANNEL)


def is_flagged() -> Column:
    """Return true if the alert channel's amplitude is finite and over the threshold; never null."""
    return is_finite(ALERT_CHANNEL) & (amplitude() > ALERT_LEVEL)


def encode_label() -> Column:
    """Encode ``reading_type`` as 0 (healthy), 1 (damaged) or null, ignoring case and padding."""
    return F.expr(
        f"CASE upper(trim(reading_type)) WHEN '{HEALTHY}' THEN 0D WHEN '{DAMAGED}' THEN 1D END"
    )


def decode_label(label: Column) -> Column:
    """Map a numeric label to its class name, preserving nulls."""
    return F.when(label == 0, HEALTHY).when(label == 1, DAMAGED)


def predicted_label(probability: Column) -> Column:
    """Return 1 if the damage probability exceeds 0.5 and 0 otherwise, preserving nulls."""
    return (probability > 0.5).cast("double")


def non_finite_channels() -> Column:
    """Return the comma-separated names of non-finite channels, or null if there are none."""
    channel_names = F.concat_ws(
        ",", *[F.when(~is_finite(name), name) for name in CHANNELS]
    )
    return F.when(~has_all_channels(), channel_names)


def rejection_reason() -> Column:
    """Return the first reason a fleet reading is invalid for monitoring, or null if it is valid."""
    return (
        F.when(~has_asset(), "no_asset")
        .when(~has_time(), "no_time")
        .when(~has_all_channels(), "bad_channel")
    )
