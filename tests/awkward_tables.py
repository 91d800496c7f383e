"""A small dataset of edge cases for testing the jobs.

All data is synthetic, including the malformed CSV and JSON.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gearpulse.functions.readings import CHANNELS
from gearpulse.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 3)

# This local time does not exist in the test session's time zone because DST starts then.
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30)

BUSY, STUCK_CLOCK, DAILY, SILENT, ALWAYS_FLAGGED, SPIKED = (2**40 + n for n in range(6))
LOW_VOLUME_ASSET_IDS = [2**40 + n for n in range(10, 30)]

LABELS = (
    ["HEALTHY"] * 8
    + ["DAMAGED"] * 3
    + [None] * 3
    + [" healthy", "Damaged  ", "", "😀", "ｚ"]
)
BAD_VALUES = [None, math.nan, math.inf, -math.inf]


def write_table(data_dir, table_name, rows, part=None):
    """Write rows as a single Parquet file, or as a numbered ``part`` in the table's directory."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    path = Path(data_dir) / f"{table_name}.parquet"
    if part is not None:
        path = path / f"part-{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    # Streams ignore dot-prefixed files, so write to one and rename it to avoid partial reads.
    tmp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema),
        tmp_path,
    )
    tmp_path.rename(path)


def write_tables(data_dir, **tables):
    """Write the given tables, create all others as empty, and return the directory path."""
    for table_name in TABLE_SCHEMAS:
        write_table(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def make_edge_case_tables():
    """Return the rows of every table, keyed by table name."""
    rng = random.Random(7)
    readings = fleet_readings(rng)
    return {
        "healthy_readings": samples(rng, "HEALTHY", 200, spread=1),
        "damaged_readings": samples(rng, "DAMAGED", 37, spread=3),
        "fleet_readings": readings,
        "label_reviews": label_reviews(rng, sorted({row[0] for row in readings})),
        "upload_lines": upload_lines(),
        "gateway_messages": gateway_messages(),
        "asset_records": asset_records(rng),
        "model_trees": model_trees(rng),
        "service_log": service_log(rng),
    }


def samples(rng, reading_type, n_rows, spread):
    """Generate samples with many tied values, one constant channel and one outlier."""
    rows = [
        [
            2**33 - 3 * n,
            *(round(rng.gauss(0, spread * k), 1) for k in range(1, 9)),
            reading_type,
        ]
        for n in range(n_rows)
    ]
    for row in rows:
        row[2] = 0.1
    rows[0][7] = 64.0
    return rows


def fleet_readings(rng):
    """Generate a shuffled feed skewed toward one turbine, one timestamp and one reading ID."""
    rows = []

    def append_row(asset_id, ts, **overrides):
        values = {
            channel: round(rng.gauss(0, 4), 1) for channel in CHANNELS
        } | overrides
        if rng.random() < 0.1 and "an9" not in overrides:
            values[rng.choice(["an3", "an4", "an9", "an10"])] = rng.choice(BAD_VALUES)
        delay = timedelta(minutes=rng.choice([-1, 0, 5, 60, 61, 12 * 24 * 60]))
        reading_id = 2**35 + (len(rows) * 7919) % 10007
        rows.append(
            (
                reading_id,
                asset_id,
                ts,
                (ts or START) + delay,
                *values.values(),
                rng.choice(LABELS),
            )
        )

    for step in range(400):
        stuck_values = {"an4": 1.5} if 20 < step < 250 else {}
        append_row(
            BUSY,
            START + timedelta(hours=step // 2 * 3),
            an3=float(step // 6 % 2),
            **stuck_values,
        )
    for _ in range(200):
        append_row(
            STUCK_CLOCK,
            DST_GAP_TIMESTAMP,
            an5=rng.choice([0.0, -0.0]),
            an6=rng.choice([1.0, 2.0]),
        )
    for offset in (-1, 0, 1):
        append_row(
            STUCK_CLOCK,
            DST_GAP_TIMESTAMP + timedelta(days=1, microseconds=offset),
            an9=6.0,
        )
    for day in range(12):
        append_row(
            DAILY,
            START + timedelta(days=day, microseconds=day // 5),
            an9=[5.0, -7.0][day != 8],
        )
        append_row(SILENT, START + timedelta(hours=13 * day), an9=0.0)
        append_row(ALWAYS_FLAGGED, START + timedelta(hours=30 * day), an9=9.0)
    for hour in range(60):
        append_row(
            SPIKED,
            START + timedelta(hours=hour),
            an9=1e9 if hour == 3 else 0.001,
            an8=3.0**hour,
        )
    for _ in range(200):
        ts = START + timedelta(minutes=10 * rng.randrange(4000))
        append_row(
            rng.choice([*LOW_VOLUME_ASSET_IDS, None, None]),
            ts if rng.random() < 0.9 else None,
        )
    for _ in range(90):
        append_row(BUSY, None)
    append_row(LOW_VOLUME_ASSET_IDS[0], START, an9=8.0)
    rows_with_duplicates = rows + [rows[-1]] * 500 + rng.sample(rows, 60)
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def label_reviews(rng, reading_ids):
    """Generate reviews with ties, conflicts, withdrawals, unknown reading IDs and one hot key."""
    reviewed_ids = [
        *rng.choices(reading_ids[:150], k=200),
        *[reading_ids[5]] * 100,
        1,
        1,
        2,
    ]
    review_ids = rng.sample(range(2**34, 2**34 + 1000), len(reviewed_ids))
    rows = [
        (
            review_id,
            reading_id,
            START + timedelta(days=rng.randrange(6)),
            rng.choice(LABELS),
            None,
        )
        for review_id, reading_id in zip(review_ids, reviewed_ids)
    ]
    return rng.sample(rows, len(rows))


def upload_lines():
    """Generate synthetic CSV lines, both valid and malformed."""
    header = "id,AN3,AN4,AN5,AN6,AN7,AN8,AN9,AN10,ReadingType"
    values = "1,2,3,4,5,6,7"
    valid_ids = ["1", "1", "+2", "-3", " 4 ", '"5"', ' " 6" ', str(2**63 - 1)]
    invalid_ids = [str(2**63), "1.0", "", "1e2"]
    valid_numbers = ["1.", ".5", "-1E-2", "+3"]
    invalid_numbers = ['"1,5"', "1e999", "NaN", "Inf", "1d", "0x1p1", "", "2 m", "\t1"]
    labels = [
        "healthy",
        ' "Damaged" ',
        "",
        "beschädigt",
        '"a,b"',
        '"a ""b"", c"',
        "HEALTHY,more",
    ]
    labels += ['"HEALTHY', 'HEALTHY"', '"HEALTHY"\t', '"HEAL""THY"']
    lines = [
        header,
        *(f"{raw_id},{values},8,HEALTHY" for raw_id in valid_ids + invalid_ids),
        *(
            f"7,{values},{raw_number},DAMAGED"
            for raw_number in valid_numbers + invalid_numbers
        ),
        *(f"8,{values},8,{label}" for label in labels),
        *["", "   ", header, header.lower()],
        *["9,1,2", "1;2;3", "," * 30_000, '"' * 30_001, "# note"],
    ]
    without_header = [*(f"{row_id},{values},8,HEALTHY" for row_id in (1, 2, 1)), header]
    files = {
        "mixed.csv": lines,
        "no_header.csv": without_header,
        "only_header.csv": [header],
    }
    return [
        (name, n, line)
        for name, file_lines in files.items()
        for n, line in enumerate(file_lines, 1)
    ]


def gateway_messages():
    """Generate synthetic JSON messages, both valid and malformed."""

    def build_element(**overrides):
        reading = {
            "ts": "2025-03-09T02:30:00Z",
            **{channel.upper(): 0.1 for channel in CHANNELS},
        }
        return {
            key: value
            for key, value in (reading | overrides).items()
            if value != "absent"
        }

    def build_payload(*elements, **overrides):
        return json.dumps(
            {"asset_id": BUSY, "firmware": "1", "readings": elements} | overrides
        )

    timestamps = [
        "2025-03-09T07:30:00.250+05:30",
        "2025-02-30T00:00:00Z",
        "2025-03-09T02:30:00",
    ]
    values = [3, -1.5e-7, 10**30, "1.5", "NaN", True, None, [1], {"x": 1}, "absent"]
    valid = build_payload(build_element())
    payloads = [
        valid,
        f" \n{valid} ",
        build_payload(
            *(build_element(ts=ts) for ts in [*timestamps, 5, None]),
            build_element(rpm=9),
        ),
        build_payload(*(build_element(AN7=value) for value in values)),
        build_payload(
            None,
            7,
            "text",
            [build_element()],
            json.dumps(build_element()),
            build_element(),
        ),
        build_payload(build_element(AN3="absent", an3=1.0), build_element()),
        build_payload(),
        build_payload(
            build_element(), build_element(x=1), build_element(note='a "b" \\')
        ).replace('"x"', '"x": 2, "x"'),
        *(
            build_payload(build_element(), asset_id=value)
            for value in ["7", 7.5, None, 2**63, -(2**63), True]
        ),
        *(
            build_payload(readings=value)
            for value in [None, "none", build_element(), f"[{valid}]"]
        ),
        *[None, "", "[]", "null", f"[{valid}]"],
        *[valid[:-1], valid + "x", valid + valid, valid[:-1] + ",}"],
        *[
            valid.replace('"', "'"),
            valid.replace("0.1", "NaN"),
            valid.replace("asset_id", "Asset_Id"),
        ],
        *[valid.replace("0.1", "1e999", 1), valid + "]", f"{valid},{valid}"],
    ]
    rows = [(2**36 + n, START, payload) for n, payload in enumerate(payloads)]
    return rows + rows[::3]


def asset_records(rng):
    """Generate tied, late, incomplete and malformed record versions, skewed toward one turbine."""

    def build_record_json():
        valid_dates = ["2025-03-10", " 2025-03-14 ", "2024-09-01"]
        dates = [*valid_dates, "2025-02-30", "2025-3-1", "1/2/2025", ""]
        numbers = ["90.5", " 1e2 ", "-.5", "90,5", "ca. 90", "NaN", "1e999", "", None]
        data = {
            "OEM": rng.choice(["Véntor", " Aero ", " "]),
            "ContractedMaintenanceProvider": rng.choice(
                ["North Crew", " south crew", None]
            ),
            "GearboxManufacturer": rng.choice(["Växel", "VÄXEL ", "齿轮", ""]),
            "HubHeight": rng.choice(numbers),
            "TurbineCapacity": rng.choice(numbers),
            "LastMaintenanceDate": rng.choice(dates),
            "InstallationDate": rng.choice(dates),
            "Blade": rng.choice(
                [{"Model": "B1", "Pitch": rng.choice(numbers)}, None, "none"]
            ),
        }
        legal = {
            "legaltags": rng.choice([[], ["a", " b"], ["", None]]),
            "status": "compliant",
        }
        content = {"kind": "turbine", "legal": legal, "data": data}
        text = json.dumps(content, indent=rng.choice([None, 1]))
        invalid_records = [
            None,
            text[:-9],
            text[:-1] + ",}",
            text + " x",
            f"[{text}]",
            "null",
            "{}",
        ]
        return text if rng.random() < 0.75 else rng.choice(invalid_records)

    asset_ids = (
        [BUSY] * 80 + [STUCK_CLOCK, DAILY, 5] * 4 + LOW_VOLUME_ASSET_IDS[:15] * 2
    )
    timestamps = [
        DST_GAP_TIMESTAMP,
        *(START + timedelta(days=day) for day in range(-2, 26, 2)),
    ]
    return [
        (2**32 + n, asset_id, rng.choice(timestamps), build_record_json())
        for n, asset_id in enumerate(asset_ids)
    ]


def model_trees(rng):
    """Generate unbalanced trees with unordered, non-contiguous node IDs, and a single-leaf tree."""

    def build_subtree(node_id, depth, min_numerator):
        if depth == 0 or (node_id and rng.random() < 0.25):
            return [
                (node_id, None, None, None, None, rng.randint(min_numerator, 16) / 16)
            ]
        left, right = 3 * node_id + 2, 3 * node_id + 1
        split = (
            node_id,
            rng.choice(CHANNELS),
            round(rng.gauss(0, 2), 1),
            left,
            right,
            None,
        )
        return [
            *build_subtree(right, depth - 1, min_numerator),
            split,
            *build_subtree(left, depth - 1, min_numerator),
        ]

    trees = [
        *(("forest_v2", "forest", 1.0, build_subtree(0, 7, 0)) for _ in range(4)),
        *(
            ("boosted", "gbt", weight, build_subtree(0, 3, -16))
            for weight in (1.0, 0.125, 0.125)
        ),
        ("stump", "forest", 1.0, build_subtree(0, 0, 0)),
    ]
    return [(2**37 - n, *tree) for n, tree in enumerate(trees)]


def service_log(rng):
    """Generate events with repeats, open outages and timestamp ties with events and readings."""
    event_types = [
        "FAILURE",
        " failure",
        "REPAIR",
        "Repair  ",
        "SERVICE",
        "",
        None,
        "reparé",
    ]
    timestamps = [
        DST_GAP_TIMESTAMP,
        *(START + timedelta(hours=36 * step) for step in range(-3, 18)),
    ]
    asset_ids = [BUSY] * 120 + [STUCK_CLOCK, 5] * 8 + LOW_VOLUME_ASSET_IDS[:10] * 4
    events = [
        (asset_id, rng.choice(timestamps), rng.choice(event_types))
        for asset_id in asset_ids
    ] + [
        (DAILY, datetime(2024, 10, 31, 23), "FAILURE"),
        (DAILY, datetime(2025, 2, 1), "REPAIR"),
        (DAILY, START + timedelta(days=2), "FAILURE"),
        (SILENT, datetime(2025, 4, 1), None),
    ]
    event_ids = rng.sample(range(2**38, 2**38 + 1000), len(events))
    return [(event_id, *event) for event_id, event in zip(event_ids, events)]
