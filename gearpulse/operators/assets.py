"""Flatten versioned JSON turbine master records into typed columns and join them to readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gearpulse.functions.parsing import (
    parse_date,
    parse_json_object,
    parse_number,
    parse_text,
)
from gearpulse.functions.times import date_of
from gearpulse.operators.joins import as_of_join, get_latest_per_key, lookup_join

VERSION_KEY = ("record_id", "asset_id", "modified_at")

# The latest modification takes precedence; ties go to the record that arrived last.
VERSION_ORDER = ("modified_at", "record_id")

# Master record schema. All values under "data" are strings, regardless of their logical type.
RECORD_SCHEMA = """
    kind string,
    legal struct<
        legaltags: array<string>, otherRelevantDataCountries: array<string>, status: string
    >,
    data struct<
        location: struct<latitude: string, longitude: string>,
        OEM: string, ContractedMaintenanceProvider: string, Model: string,
        PitchRange: string, YawRange: string, TowerHeight: string,
        Blade: struct<Model: string, Pitch: string, Material: string>,
        HubHeight: string, TurbineCapacity: string, RotorDiameter: string,
        RotorSweptArea: string, TotalHeight: string,
        GearboxManufacturer: string, GearboxBearingManufacturer: string,
        LastMaintenanceDate: string, InstallationDate: string
    >
"""


def _parse_list(items: Column) -> Column:
    return parse_text(F.array_join(F.transform(items, parse_text), ","))


# Maps each flattened column to its nested field path and parser.
FLAT_COLUMNS = {
    "record_kind": ("kind", parse_text),
    "legal_tags": ("legal.legaltags", _parse_list),
    "countries": ("legal.otherRelevantDataCountries", _parse_list),
    "legal_status": ("legal.status", parse_text),
    "latitude": ("data.location.latitude", parse_number),
    "longitude": ("data.location.longitude", parse_number),
    "oem": ("data.OEM", parse_text),
    "provider": ("data.ContractedMaintenanceProvider", parse_text),
    "model": ("data.Model", parse_text),
    "pitch_range": ("data.PitchRange", parse_text),
    "yaw_range": ("data.YawRange", parse_text),
    "tower_height": ("data.TowerHeight", parse_number),
    "blade_model": ("data.Blade.Model", parse_text),
    "blade_pitch": ("data.Blade.Pitch", parse_number),
    "blade_material": ("data.Blade.Material", parse_text),
    "hub_height": ("data.HubHeight", parse_number),
    "turbine_capacity": ("data.TurbineCapacity", parse_number),
    "rotor_diameter": ("data.RotorDiameter", parse_number),
    "rotor_swept_area": ("data.RotorSweptArea", parse_number),
    "total_height": ("data.TotalHeight", parse_number),
    "gearbox_manufacturer": ("data.GearboxManufacturer", parse_text),
    "gearbox_bearing_manufacturer": ("data.GearboxBearingManufacturer", parse_text),
    "last_maintenance_date": ("data.LastMaintenanceDate", parse_date),
    "installation_date": ("data.InstallationDate", parse_date),
}


def is_valid_record() -> Column:
    """True if ``record_json`` is exactly one strictly valid JSON object."""
    return parse_json_object(F.col("record_json")).isNotNull()


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the record versions that fail to parse, including their raw JSON."""
    return records.filter(~is_valid_record())


def get_valid_versions(records: DataFrame, *columns: str) -> DataFrame:
    """Parse valid record versions into the requested flattened columns (all by default)."""
    flattened_cols = [
        parse(F.col(f"record.{path}")).alias(name)
        for name in columns or FLAT_COLUMNS
        for path, parse in [FLAT_COLUMNS[name]]
    ]
    # explode() blocks predicate pushdown, which would otherwise parse the JSON again in filters.
    parsed = F.when(
        is_valid_record(), F.array(F.from_json("record_json", RECORD_SCHEMA))
    )
    nested_df = records.select(*VERSION_KEY, F.explode(parsed).alias("record"))
    return nested_df.select(*VERSION_KEY, *flattened_cols)


def get_current_versions(records: DataFrame, *columns: str) -> DataFrame:
    """Return each turbine's latest valid version, without filling nulls from older versions."""
    return get_latest_per_key(
        get_valid_versions(records, *columns), ["asset_id"], VERSION_ORDER
    )


def get_service_dates(records: DataFrame) -> DataFrame:
    """Return each distinct ``service_date`` per turbine with its earliest ``recorded_on`` date."""
    versions_df = get_valid_versions(records, "last_maintenance_date")
    dates_df = versions_df.withColumnRenamed(
        "last_maintenance_date", "service_date"
    ).dropna()
    first_recorded_on = F.min(date_of("modified_at")).alias("recorded_on")
    return dates_df.groupBy("asset_id", "service_date").agg(first_recorded_on)


def with_current_record(
    readings: DataFrame, records: DataFrame, *columns: str
) -> DataFrame:
    """Add columns from the turbine's current record; readings of unknown turbines get nulls."""
    return lookup_join(readings, get_current_versions(records, *columns), ["asset_id"])


def with_record_as_of(
    readings: DataFrame, records: DataFrame, *columns: str
) -> DataFrame:
    """Join each reading to its turbine's record as of ``ts`` and add ``days_since_maintenance``."""
    versions_df = get_valid_versions(records, *columns, "last_maintenance_date")
    days_since_maintenance = F.datediff(date_of("ts"), "last_maintenance_date")
    joined_df = as_of_join(readings, versions_df, "asset_id", "ts", VERSION_ORDER)
    return joined_df.withColumn("days_since_maintenance", days_since_maintenance)
