"""Small test tables covering edge cases found in real data. All content is synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from prepspark.functions.requests import COLUMN_STRATEGIES, STAGES
from prepspark.queries.columns import NUM_BANDS, GAUGES, MANIFEST_SCHEMA

_MISSING_NUMBERS = (None, math.nan, math.inf, -math.inf)
# Values that differ only in case, whitespace or Unicode form, resemble nulls, or need escaping in SQL, paths and CSV.
_PORTS = (
    "Avel",
    "avel",
    "Avel ",
    "D\u00f6rn",
    "Do\u0308rn",
    "St. O'Rel, `${x}`",
    "a\\b",
)
_TOWNS = ("", "NA", "Unknown", "10", "9", "\uffee", "\U0001f3d4", " padded ")
_REMARKS = (
    'said "no"',
    "two\nlines",
    "old\rmac",
    "dos\r\nline",
    "ends in \\",
    "#hash",
    '"',
    " ",
    "x" * 30_000,
)
_INT_COLUMNS = {
    "survived",
    "travel_class",
    "siblings",
    "parents",
    "batch_no",
    "humidity",
    "l_linenumber",
    "label",
}

# Deliberately corrupted CSV records.
_BAD_MANIFEST_LINES = (
    "",
    "   ",
    '1,0,3,"never closed,male,20',
    '2,0,3,"text" after,male,20',
    "3,0,3,a,male,20,0,0,t,5,c,p,thirteenth",
    "4,yes,3,a,male,20",
    "5,0,3,a,male,1d",
    '6,0,3,a,male,20,0,0,t,"12,50"',
    "7,0,3,a,male,1e999",
    "9223372036854775808,0,3",
    "8,0,3.0",
    "\u0661,0,3",
    '" 9 ",+1,003,mid"quote,"",.5e1,NA,#N/A N/A,"a""b",5.,\\,"Avel"',
    "10",
    ",,,,,,,,,,,",
    "\t",
)
_STAGE_REQUESTS = (
    None,
    "",
    "[]",
    "[,]",
    "] [",
    "[imputation]",
    '["imputation" "outlier"]',
    "['imputation\"]",
    '["out\\lier"]',
    '["encoding", "imputation"',
    "Try ['\tENCODING ', \"sampling\",\n'profiling', 'encoding', 'tidy', ] first [2]",
    "[__import__('os').getcwd()]",
)


def write_edge_case_tables(output_dir: Path) -> None:
    """Write Parquet tables with missing values. In most, one hot key or duplicate group holds a third of the rows."""
    rng = random.Random(7)
    uploads, lines, steps = _generate_uploads(rng)
    tables = {
        "air_readings": _generate_air_readings(rng),
        "passengers": [
            _generate_passenger(rng, passenger_id) for passenger_id in range(1, 301)
        ],
        "passenger_batches": _generate_deliveries(rng),
        "inspections": _generate_inspections(rng),
        "spectra": _vectors(
            rng, ("spectrum_id", "material", "bands"), NUM_BANDS, ("oak", "Oak", "tin")
        ),
        "embeddings": _vectors(rng, ("vec_id", "label", "embedding"), 64, (0, 1, 2)),
        "manifest_lines": _generate_manifest_lines(rng),
        "uploads": uploads,
        "upload_lines": lines,
        "plan_steps": steps,
        **_generate_trade_tables(rng),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        pq.write_table(
            table.cast(pa.schema(map(_downcast_int_field, table.schema))),
            output_dir / f"{name}.parquet",
        )


def _downcast_int_field(field: pa.Field) -> pa.Field:
    if pa.types.is_list(field.type):
        return field.with_type(pa.list_(pa.float32()))
    return field.with_type(pa.int32()) if field.name in _INT_COLUMNS else field


def _inject_missing_values(
    rng: random.Random, row: dict[str, Any], rate: float = 0.06
) -> dict[str, Any]:
    return {
        name: (
            value
            if rng.random() > rate
            else rng.choice(_MISSING_NUMBERS) if isinstance(value, float) else None
        )
        for name, value in row.items()
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 3, 1) + timedelta(hours=rng.randrange(120))


def _generate_air_readings(rng: random.Random) -> list[dict]:
    def generate_reading(reading_id: int) -> dict:
        temperature = rng.gauss(10, 6)
        measurements = {
            "sensor_model": rng.choice(("vx", "VX", "")),
            "wind_dir": rng.choice(("N", "NE", "S", "w")),
            "temp_avg": round(temperature, 1) if reading_id % 90 else -99.9,
            "temp_max": round(temperature + rng.random() * 4, 1),
            "temp_min": round(temperature - rng.random() * 4, 1),
            "pressure": round(rng.gauss(1013, 8), 1) if reading_id % 70 else 9999.9,
            "humidity": rng.randrange(-3, 100),
            "visibility": 12.5,
            "wind_speed": round(rng.expovariate(0.1), 1),
            "wind_max": round(1 + rng.lognormvariate(2, 1), 1),
            "rain": rng.choice((0.0, -0.0, 0.0, 0.0, 0.0, 0.0, 2.5)),
            "ozone": float(rng.randrange(90)) if reading_id % 5 == 0 else None,
            "pm25": rng.lognormvariate(3, 0.7) - temperature,
        }
        keys = {
            "reading_id": reading_id,
            "station_id": rng.choice((1, rng.randrange(2, 400))),
        }
        times = {
            "measured_at": _random_timestamp(rng) if reading_id % 40 else None,
            "received_at": _random_timestamp(rng),
        }
        return (
            keys
            | times
            | (
                measurements
                if reading_id == 1
                else _inject_missing_values(rng, measurements)
            )
        )

    rows = [generate_reading(reading_id) for reading_id in range(1, 241)]
    return rows + [rows[0]] * 120 + rng.sample(rows, 8)


def _generate_passenger(rng: random.Random, passenger_id: int) -> dict:
    is_near_duplicate = passenger_id % 3 == 0
    row = {
        "survived": int(rng.random() < 0.3),
        "travel_class": 3 if is_near_duplicate else rng.choice((1, 2, 3)),
        "full_name": f'Name {rng.random():.6f}, "{passenger_id}"',
        "sex": "male" if is_near_duplicate else rng.choice(("male", "female")),
        "age": (
            30.0
            if is_near_duplicate
            else rng.choice((float(rng.randrange(70)),) * 20 + (999.0, -1.0))
        ),
        "siblings": rng.choice((0, 0, 0, 1, 2, 8)),
        "parents": rng.choice((0, 0, 0, 0, 0, 3)),
        "ticket": "CREW" if is_near_duplicate else f"T{rng.randrange(150)}",
        "fare": 8.0 if is_near_duplicate else round(rng.lognormvariate(3, 1) - 4, 1),
        "cabin": f"C{rng.randrange(30)}" if passenger_id % 4 == 0 else None,
        "port": rng.choice(_PORTS),
        "hometown": rng.choice(
            (None, rng.choice(_TOWNS), f"Town {rng.randrange(400)}")
        ),
        "occupation": f"trade {rng.randrange(12)}",
        "insured": rng.random() < 0.5,
        "booked_on": date(2024, 5, rng.randrange(1, 20)),
        "remarks": (
            _REMARKS[passenger_id // 10 % len(_REMARKS)]
            if passenger_id % 10 == 0
            else None
        ),
    }
    return {"passenger_id": passenger_id, **_inject_missing_values(rng, row)}


def _generate_deliveries(rng: random.Random) -> list[dict]:
    def generate_delivery(delivery_id: int) -> dict:
        keys = {
            "delivery_id": delivery_id,
            "batch_no": rng.choice((1, 1, 2, 3)) if delivery_id > 1 else 9,
        }
        changed_at = datetime(2025, 1, rng.randrange(1, 4))
        passenger = _generate_passenger(rng, delivery_id) | {
            "passenger_id": rng.choice((5, rng.randrange(250, 350)))
        }
        unseen_values = (
            {"port": "Newport", "sex": "other", "fare": -500.0}
            if delivery_id % 15 == 0
            else {}
        )
        return {**keys, "changed_at": changed_at, **passenger, **unseen_values}

    rows = [generate_delivery(delivery_id) for delivery_id in range(1, 91)]
    return rows + [rows[3]] * 45 + rng.sample(rows, 5)


def _generate_inspections(rng: random.Random) -> list[dict]:
    def generate_inspection(row_id: int, defect: str | None) -> dict:
        size = rng.gauss(len(defect or ""), 2)
        heat = rng.gauss(0, 2)
        gauges = {
            name: round(size * (i % 5) + heat * (i % 3) + rng.gauss(0, 1), 2)
            for i, name in enumerate(GAUGES)
        }
        gauges |= {
            "m27": round(1e6 + rng.gauss(0, 0.5), 2),
            "m28": float(row_id % 2),
            "m29": 0.1,
            "m30": gauges["m03"],
        }
        labels = {
            "defect": defect,
            **_inject_missing_values(
                rng, {"service_hours": round(900 + 40 * heat + rng.gauss(0, 9), 1)}
            ),
        }
        return {
            "inspection_id": row_id,
            **(gauges if row_id < 8 else _inject_missing_values(rng, gauges, 0.003)),
            **labels,
        }

    classes = (
        ["lone"]
        + ["few"] * 3
        + ["crack"] * 50
        + ["Crack"] * 30
        + ["pass"] * 120
        + [None] * 6
    )
    rows = [
        generate_inspection(row_id, defect) for row_id, defect in enumerate(classes, 1)
    ]
    return rows + [rows[5] | {"inspection_id": -i} for i in range(30)]


def _vectors(
    rng: random.Random, columns: tuple[str, str, str], dim: int, labels: tuple
) -> list[dict]:
    def make_vector() -> list[float]:
        weights = [rng.gauss(0, 1 / freq) for freq in range(1, 14)]
        return [
            sum(w * math.sin(freq * i / 19) for freq, w in enumerate(weights, 1))
            for i in range(dim)
        ]

    invalid = [
        None,
        [],
        make_vector()[:-1],
        make_vector() + [1.0],
        *([x] + make_vector()[1:] for x in _MISSING_NUMBERS),
    ]
    vectors = [make_vector() for _ in range(30)]
    indexed_vectors = enumerate(vectors + vectors[:1] * 15 + invalid)
    return [
        dict(zip(columns, (row_id, rng.choice((*labels, None)), values)))
        for row_id, values in indexed_vectors
    ]


def _generate_manifest_lines(rng: random.Random) -> list[dict]:
    def generate_record(passenger_id: int) -> str:
        passenger = _generate_passenger(rng, passenger_id)
        fields = (passenger[name] for name in MANIFEST_SCHEMA.names)
        return ",".join(
            "" if field is None else '"{}"'.format(str(field).replace('"', '""'))
            for field in fields
        )

    header = ",".join(MANIFEST_SCHEMA.names)
    files = {
        "": [header, *map(generate_record, range(20))],
        "a b/c=%41~*é.csv": [
            header,
            *map(generate_record, range(120)),
            *_BAD_MANIFEST_LINES,
            header,
        ],
        "_hidden.csv": [header, *[generate_record(1)] * 70],
        "only-header.csv": [header],
    }
    lines = ((name, line) for name, content in files.items() for line in content)
    return [
        {"line_id": line_id, "file_name": name, "line_text": line}
        for line_id, (name, line) in enumerate(lines)
    ]


def _generate_uploads(rng: random.Random) -> tuple[list[dict], list[dict], list[dict]]:
    generators = {
        "flag": lambda: rng.choice(("1", "1.0", "1", "1", "0", "-0")),
        "amount": lambda: f"{rng.lognormvariate(2, 1) - 3:.1f}",
        '"a, b"': lambda: rng.choice(("x", "X", " x", '"two\nlines"', "é")),
        "zip": lambda: f"{rng.randrange(40):05d}",
        "mixed": lambda: rng.choice(("1", "2", "1d")),
        "same": lambda: "0.1",
        "void": lambda: "NULL",
        "truth": lambda: rng.choice(("True", "false")),
        **{f"n{i}": lambda: str(rng.randrange(-9, 60)) for i in range(5)},
    }

    def generate_csv(num_rows: int, null_rate: float) -> list[str]:
        names = [
            *rng.sample(
                list(generators),
                (
                    rng.randrange(2, len(generators) + 1)
                    if num_rows < 200
                    else len(generators)
                ),
            ),
            "amount",
        ]
        body = [
            ",".join(
                generators[name]() if rng.random() > null_rate else "NA"
                for name in names
            )
            for _ in range(num_rows)
        ]
        return [",".join(names), *body]

    valid_files = [
        generate_csv(220, 0.05),
        *(generate_csv(rng.randrange(1, 25), rng.choice((0, 0.15))) for _ in range(24)),
    ]
    # Deliberately corrupted files.
    bad_files = [
        [],
        [" "],
        ['"open', "1"],
        ["a,b"],
        ["a,b", "", "1"],
        ["a,b", "1,2,3", '"x"y', "1,2", "1,2"],
        ["a", "NA"],
    ]
    uploads, lines, steps = [], [], []
    for upload_id, file_lines in enumerate(valid_files + bad_files, 1):
        lines += [
            {"upload_id": upload_id, "line_no": i, "line_text": text}
            for i, text in enumerate(file_lines)
        ]
        request = (
            _STAGE_REQUESTS[upload_id - 19]
            if 19 <= upload_id < 19 + len(_STAGE_REQUESTS)
            else str(rng.sample(STAGES, 7))
        )
        uploads.append(
            {
                "upload_id": upload_id,
                "source_kind": "url" if upload_id % 4 == 0 else "file",
                "file_name": {7: "a.CSV", 8: "a.txt", 9: "a.csv "}.get(
                    upload_id, "a.csv"
                ),
                "learning_objective": (
                    "",
                    "CLASSIFICATION",
                    "Regression",
                    "regression, classification",
                )[upload_id % 4],
                "requested_stages": request,
                "submitted_at": _random_timestamp(rng),
            }
        )
        for _ in range(60 if upload_id == 1 else 20):
            stage = rng.choice(
                (*COLUMN_STRATEGIES, *COLUMN_STRATEGIES, "Outlier", None)
            )
            strategy = rng.choice((*COLUMN_STRATEGIES.get(stage, ()) * 2, "Mean", None))
            name = rng.choice((*generators, "amount", "absent", None))
            step = {
                "upload_id": upload_id,
                "stage": stage,
                "column_name": name and name.strip('"'),
            }
            steps.append({"step_id": len(steps), **step, "strategy": strategy})
    return uploads[:2] + uploads[3:], lines, steps


def _generate_trade_tables(rng: random.Random) -> dict[str, list[dict]]:
    def generate_line_item() -> dict:
        keys = {
            "l_partkey": rng.randrange(50),
            "l_suppkey": rng.randrange(9),
            "l_linenumber": rng.randrange(1, 3),
        }
        amounts = {
            "l_quantity": float(rng.randrange(50)),
            "l_extendedprice": rng.random() * 900,
        }
        rates = {"l_discount": rng.choice((0.0, -0.0, 0.05)), "l_tax": 0.1}
        flags = {
            "l_returnflag": rng.choice("ANR"),
            "l_linestatus": rng.choice("OF"),
            "l_shipdate": _random_timestamp(rng),
        }
        return {
            "l_orderkey": rng.randrange(30),
            **_inject_missing_values(rng, keys | amounts | rates | flags),
        }

    def generate_order(order_key: int) -> dict:
        row = {
            "o_custkey": rng.choice((1, rng.randrange(500))),
            "o_orderstatus": rng.choice("OOOFf"),
            "o_totalprice": round(rng.lognormvariate(5, 1), 1),
            "o_orderdate": _random_timestamp(rng),
            "o_orderpriority": rng.choice(("1-HIGH", "1-high", "2.LOW")),
        }
        return {"o_orderkey": order_key, **_inject_missing_values(rng, row)}

    def generate_event(index: int) -> dict:
        row = {
            "ts": _random_timestamp(rng),
            "user_id": rng.randrange(9),
            "event_type": rng.choice(_PORTS),
            "value": round(rng.expovariate(0.02), 1),
            "props": "{}",
        }
        return {"event_id": index // 2, **_inject_missing_values(rng, row)}

    line_items = [generate_line_item() for _ in range(80)]
    return {
        "lineitem": line_items + line_items[:1] * 40,
        "orders": [generate_order(order_key) for order_key in range(200)],
        "events": [generate_event(index) for index in range(120)],
    }
