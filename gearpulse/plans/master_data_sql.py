"""DuckDB reference queries for the master data jobs."""

from gearpulse.plans.common_sql import (
    CHANNEL_LIST,
    CURRENT_RECORDS,
    READINGS,
    RECORDS,
    VALID_RECORDS,
    record_date,
    record_number,
    record_text,
)


def _record_list_text(json_path: str) -> str:
    items = f"json_extract_string(body, '$.{json_path}[*]')"
    trimmed = f"list_transform({items}, lambda item: nullif(trim(item, ' '), ''))"
    return f"nullif(array_to_string({trimmed}, ','), '')"


FLAT_RECORDS = f"""
    SELECT record_id, asset_id, modified_at, body IS NOT NULL AS is_valid,
           {record_text("kind")} AS record_kind,
           {_record_list_text("legal.legaltags")} AS legal_tags,
           {_record_list_text("legal.otherRelevantDataCountries")} AS countries,
           {record_text("legal.status")} AS legal_status,
           {record_number("data.location.latitude")} AS latitude,
           {record_number("data.location.longitude")} AS longitude,
           {record_text("data.OEM")} AS oem,
           {record_text("data.ContractedMaintenanceProvider")} AS provider,
           {record_text("data.Model")} AS model,
           {record_text("data.PitchRange")} AS pitch_range,
           {record_text("data.YawRange")} AS yaw_range,
           {record_number("data.TowerHeight")} AS tower_height,
           {record_text("data.Blade.Model")} AS blade_model,
           {record_number("data.Blade.Pitch")} AS blade_pitch,
           {record_text("data.Blade.Material")} AS blade_material,
           {record_number("data.HubHeight")} AS hub_height,
           {record_number("data.TurbineCapacity")} AS turbine_capacity,
           {record_number("data.RotorDiameter")} AS rotor_diameter,
           {record_number("data.RotorSweptArea")} AS rotor_swept_area,
           {record_number("data.TotalHeight")} AS total_height,
           {record_text("data.GearboxManufacturer")} AS gearbox_manufacturer,
           {record_text("data.GearboxBearingManufacturer")} AS gearbox_bearing_manufacturer,
           {record_date("data.LastMaintenanceDate")} AS last_maintenance_date,
           {record_date("data.InstallationDate")} AS installation_date
    FROM {RECORDS}"""

MALFORMED_RECORDS = f"SELECT * EXCLUDE (body) FROM {RECORDS} WHERE body IS NULL"

CURRENT_ASSETS = f"""
    SELECT asset_id, record_id, modified_at,
           {record_text("data.ContractedMaintenanceProvider")} AS provider,
           {record_text("data.GearboxManufacturer")} AS gearbox_manufacturer,
           {record_date("data.LastMaintenanceDate")} AS last_maintenance_date
    FROM {CURRENT_RECORDS}"""

READINGS_WITH_CURRENT_RECORD = f"""
    WITH assets AS (
        SELECT asset_id, record_id, {record_text("data.OEM")} AS oem,
               {record_text("data.GearboxManufacturer")} AS gearbox_manufacturer,
               {record_number("data.HubHeight")} AS hub_height,
               {record_number("data.TurbineCapacity")} AS turbine_capacity,
               {record_date("data.InstallationDate")} AS installed
        FROM {CURRENT_RECORDS})
    SELECT reading_id, asset_id, ts, {CHANNEL_LIST}, record_id, oem, gearbox_manufacturer,
           hub_height, turbine_capacity, (ts::DATE - installed)::INTEGER AS age_days
    FROM {READINGS} LEFT JOIN assets USING (asset_id)"""

READINGS_WITH_RECORD_AS_OF = f"""
    WITH versions AS (
        SELECT asset_id, record_id, modified_at,
               {record_text("data.ContractedMaintenanceProvider")} AS provider,
               {record_date("data.LastMaintenanceDate")} AS serviced
        FROM {VALID_RECORDS})
    SELECT reading_id, r.asset_id, ts, record_id, provider,
           (ts::DATE - serviced)::INTEGER AS days_since_maintenance
    FROM {READINGS} r LEFT JOIN versions v ON v.asset_id = r.asset_id AND modified_at <= ts
    QUALIFY row_number() OVER (
        PARTITION BY reading_id ORDER BY modified_at DESC, record_id DESC) = 1"""
