"""Generate synthetic readings for testing the jobs before real labelled data is available."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearpulse.functions.randomness import DEFAULT_SEED, random_normal
from gearpulse.functions.readings import DAMAGED, HEALTHY

STEPS_PER_UNIT = 1000


class ChannelProfile(NamedTuple):
    """A normal distribution whose samples are clamped to a range."""

    minimum: float
    maximum: float
    mean: float
    stddev: float


# Minimum, maximum, mean and standard deviation of each accelerometer, by gearbox condition.
PROFILES = {
    DAMAGED: {
        "an3": ChannelProfile(-10.7, 10.96, -0.03, 2.82),
        "an4": ChannelProfile(-11.64, 11.61, -0.02, 2.72),
        "an5": ChannelProfile(-16.46, 17.81, -0.14, 3.98),
        "an6": ChannelProfile(-20.31, 19.1, -0.05, 4.45),
        "an7": ChannelProfile(-17.83, 16.71, -0.06, 4.01),
        "an8": ChannelProfile(-36.83, 35.56, -0.04, 8.3),
        "an9": ChannelProfile(-29.99, 30.48, -0.09, 7.23),
        "an10": ChannelProfile(-16.96, 16.65, -0.02, 4.07),
    },
    HEALTHY: {
        "an3": ChannelProfile(-9.42, 9.51, 0, 1.13),
        "an4": ChannelProfile(-10.37, 10.86, 0, 1.91),
        "an5": ChannelProfile(-9.29, 10.15, -0.09, 1.72),
        "an6": ChannelProfile(-14.78, 14.88, -0.24, 2.81),
        "an7": ChannelProfile(-14.9, 15.28, 0.02, 2.62),
        "an8": ChannelProfile(-21.93, 23.08, -0.09, 4.75),
        "an9": ChannelProfile(-8.08, 8.72, -0.38, 2.04),
        "an10": ChannelProfile(-9.87, 11.32, 0.01, 1.91),
    },
}

# Rows per class in a full-size synthetic study; about 1% of readings are in the damaged class.
STUDY_ROWS = {DAMAGED: 250_000, HEALTHY: 24_000_000}


def generate_readings(
    ids: DataFrame,
    reading_type: str,
    profiles: dict[str, ChannelProfile] | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate one ``reading_type`` reading per ``id`` with independent channels; no shuffle."""

    def sample_channel(channel: str, profile: ChannelProfile) -> Column:
        normal = random_normal(["id"], f"{reading_type}:{channel}", seed)
        rounded = (
            F.rint((normal * profile.stddev + profile.mean) * STEPS_PER_UNIT)
            / STEPS_PER_UNIT
        )
        return F.least(
            F.greatest(rounded, F.lit(profile.minimum)), F.lit(profile.maximum)
        )

    channel_profiles = profiles or PROFILES[reading_type]
    channels = [
        sample_channel(name, profile).alias(name)
        for name, profile in channel_profiles.items()
    ]
    return ids.select("id", *channels, F.lit(reading_type).alias("reading_type"))
