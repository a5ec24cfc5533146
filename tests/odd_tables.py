"""Generate small source tables that cover the edge cases their schemas allow.

Columns have low cardinality, so ties, duplicates and nulls are common. Timestamps fall on and around
minute, hour and day boundaries. Keys are skewed: one user and one session each have a third of the rows.
All names, including the corrupted ones, are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tunelake.plans.monitoring import series
from tunelake.schemas import SOURCE_TABLES, TOPICS, json_key

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us"),
    "array<struct<name:string,value:string>>": pa.list_(
        pa.struct([("name", pa.string()), ("value", pa.string())])
    ),
}

NAN, INFINITY = float("nan"), float("inf")
EPOCH = datetime(1970, 1, 1)
ARTISTS = [
    "Oda",
    "oda ",
    '"Oda"',
    "Odb",
    "Ur\\sk",
    "Ursk",
    "Zélo",
    "ZÃ©lo",
    "Z\\xc3\\xa9lo",
    "",
    "月",
]
ARTISTS += [f"Band {number}" for number in range(14)]
TITLES = [
    "One",
    "one",
    "Ono",
    '"One"',
    "Two Tides",
    "Two Tide",
    "Tow Tides",
    "Thrée",
    "Three",
    "",
    "a",
    "bad\\xff",
]
PAGES = ["NextSong"] * 5 + [
    "Home",
    "Upgrade",
    "Upgrade",
    "Submit Upgrade",
    "Error",
    "nextsong",
]
STATES = {"AB": "Abland", "CD": "Cedia", "EF": "Efton"}


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SOURCE_TABLES[name].items()]
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every source table as Parquet. Omitted tables are empty and omitted columns are null."""
    for name in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _inject_nulls(rng: random.Random, row: dict, null_rate: float) -> dict:
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _generate_event(rng: random.Random) -> dict:
    day = rng.choice([0, 0, 1, 1, 2, 8, 9, 17, 33, 34, 70])
    minute = rng.choice([0, 1, 5, 10, 15, 29, 30, 59, 60, 61, 65, 90, 120, 151])
    ts = datetime(2024, 12, 31, 23) + timedelta(
        days=day, minutes=minute, milliseconds=rng.choice([0, 0, -1, 1, 5000])
    )
    user_id = 1 if rng.random() < 1 / 3 else rng.randrange(2, 25)
    row = {
        "ts": ts,
        "session_id": 1 if rng.random() < 1 / 3 else day * 10 + rng.randrange(2, 8),
        "item_in_session": rng.randrange(3),
        "user_id": user_id,
        "first_name": f"First{user_id}",
        "last_name": rng.choice(["Early", "Late"]) if user_id == 2 else "Last",
        "gender": "FM"[user_id % 2],
        "registration": rng.choice([7, 7, 7, 8]),
        "level": (
            rng.choice(["free", "paid", "trial"])
            if user_id < 5
            else ["free", "paid"][(user_id + day // 9) % 2]
        ),
        "city": rng.choice(["Ash", "ash", "Elm"]),
        "state": rng.choice([*STATES, *STATES, "ab", "NA", ""]),
        "lat": rng.choice([41.25, 0.0005, 7.0]),
        "lon": rng.choice([-87.0, -0.00025]),
        "zip": 501,
        "user_agent": "Client " * rng.choice([1, 1, 700]),
        "auth": "Logged In",
        "artist": rng.choice(ARTISTS),
        "song": rng.choice(TITLES),
        "duration": rng.choice(
            [
                120.0,
                120.0,
                600.0,
                59.5,
                3600.0,
                86400.0,
                86400.5,
                0.0,
                -1.0,
                NAN,
                INFINITY,
            ]
        ),
        "page": rng.choice(PAGES),
        "method": rng.choice(["GET", "PUT"]),
        "status": rng.choice([200, 200, 399, 400, 499, 500, 599, 600]),
        "success": rng.random() < 0.4,
        "year": ts.year,
        "month": ts.month,
        "day": ts.day,
        "hour": ts.hour,
    }
    delay = timedelta(
        microseconds=rng.choice(
            [1500, 2_000_000, 5_000_000, 5_001_999, -700, 9 * 10**10, 2 * 10**12]
        )
    )
    return _inject_nulls(rng, row, 0.03) | {"processed_time": ts + delay}


def _generate_events(rng: random.Random, count: int) -> list[dict]:
    rows = [_generate_event(rng) for _ in range(count)]
    late_duplicates = [
        row | {"processed_time": row["processed_time"] + timedelta(days=30)}
        for row in rows[:30]
    ]
    level_variants = [
        row | {"level": rng.choice(["free", "paid", None])} for row in rows[20:50]
    ]
    null_rows = [{"processed_time": datetime(2025, month, 5)} for month in (1, 1, 3)]
    return (
        rows + rows[:10] + [rows[0]] * 40 + late_duplicates + level_variants + null_rows
    )


def _generate_songs(rng: random.Random) -> list[dict]:
    def generate_song() -> dict:
        measures = dict.fromkeys(SOURCE_TABLES["songs"], 0) | {
            name: rng.randrange(1, 200) / 2
            for name, dtype in SOURCE_TABLES["songs"].items()
            if dtype == "double"
        }
        text_choices = {
            "artist_name": ARTISTS[:-1],
            "title": TITLES,
            "artist_location": "Zé",
        }
        text_fields = {
            name: rng.choice(values) for name, values in text_choices.items()
        }
        return _inject_nulls(rng, measures | text_fields, 0.08) | {
            "song_id": f"S{rng.randrange(260):03}"
        }

    rows = [generate_song() for _ in range(320)]
    return rows + rows[:5]


def _generate_messages(rng: random.Random) -> list[dict]:
    rows, offsets = [], {}
    for i in range(900):
        topic = rng.choice([*TOPICS, TOPICS[0]])
        event = _generate_event(rng) | {"duration": 200.5}
        event["ts"] = event["ts"] and (event["ts"] - EPOCH) // timedelta(milliseconds=1)
        json_fields = {
            json_key(name): event[name] for name in topic.fields if rng.random() > 0.02
        }
        if rng.random() < 0.2:
            json_fields["sessionid"] = json_fields.pop("sessionId", None)
        if rng.random() < 0.3:
            key = rng.choice(list(json_fields))
            json_fields[key] = rng.choice(
                [str(json_fields[key]), "", "n/a", [1], {"a": 1}, True, 7, 10**15]
            )
        payload = json.dumps(
            json_fields,
            ensure_ascii=rng.random() < 0.5,
            indent=rng.choice([None, None, 1]),
        )
        if rng.random() < 0.12:
            malformed_payloads = [payload[:-9], payload + " x", f"[{payload}]"]
            payload = rng.choice(
                [None, "", " \n", "{}", "[]", "null", "7", *malformed_payloads]
            )
        for _ in range(rng.choice([1, 1, 1, 2])):
            topic_partition = (
                rng.choice([topic.name] * 20 + ["other_events"]),
                rng.choice([0, 0, 1]),
            )
            offsets[topic_partition] = offsets.get(
                topic_partition, 2**33
            ) + rng.choice([1, 1, 1, 1, 2, 9000])
            rows.append(
                {
                    "topic": topic_partition[0],
                    "partition_id": topic_partition[1],
                    "msg_offset": offsets[topic_partition],
                    "broker_ts": datetime(2025, 3, 12, 23)
                    + timedelta(minutes=i // 7 + rng.randrange(3)),
                    "payload": payload,
                }
            )
    rng.shuffle(rows)
    return rows


def _generate_metric_samples(rng: random.Random) -> list[dict]:
    consumer_labels = {
        "consumergroup": ["g", "h"],
        "topic": ["t"],
        "partition": ["0", "1"],
        "instance": ["x", "x", "y"],
    }
    operator_labels = {
        "operator_name": ["Source: a", "Source: b", "source", "After Source"],
        "instance": ["x", "y"],
    }
    labels_by_metric = {
        series.CONSUMER_LAG: consumer_labels,
        series.COMMITTED_OFFSET: consumer_labels,
        series.END_OFFSET: {
            "topic": ["t"],
            "partition": ["0", "1"],
            "instance": ["x", "y"],
        },
        series.RUNNING_JOBS: {"instance": ["x", "y"], "job": ["a", "b"]},
        series.RECORDS_PER_SECOND: operator_labels,
        series.RECORDS_TOTAL: operator_labels,
    }
    for gauge in (series.CPU_LOAD, series.HEAP_USED, series.MANAGED_USED):
        for role in (series.MANAGER, series.WORKER):
            labels_by_metric[gauge.format(role=role)] = {
                "instance": ["x"],
                "tm_id": ["1", "2"],
            }
    rows = []
    for _ in range(5000):
        metric = rng.choice(
            [*labels_by_metric, *[series.CONSUMER_LAG] * 3, series.COMMITTED_OFFSET]
        )
        labels = [
            {"name": name, "value": rng.choice(values)}
            for name, values in labels_by_metric[metric].items()
        ]
        labels = [
            _inject_nulls(rng, label, 0.02) for label in rng.sample(labels, len(labels))
        ]
        seconds = rng.choice([0, 0, 3600, 3 * 3600]) + rng.randrange(-20, 21) * 15
        value = (
            rng.choice([0, 0, 1])
            if metric == series.RUNNING_JOBS
            else 400 + seconds + rng.randrange(3)
        )
        rows.append(
            {
                "metric": metric,
                "labels": labels,
                "ts": datetime(2025, 3, 1)
                + timedelta(seconds=seconds, milliseconds=rng.choice([0, 0, -1, 7001])),
                "value": (
                    rng.choice([None, NAN, INFINITY, -1, 0, 3])
                    if rng.random() < 0.15
                    else value
                ),
            }
        )
    return rows + [
        {"metric": "up", "labels": [], "ts": datetime(2025, 3, 1, 3, 4), "value": 1.0}
    ]


def _generate_network_samples(rng: random.Random) -> list[dict]:
    def generate_sample() -> dict:
        label_choices = {
            "instance": "xy",
            "tm_id": "12",
            "task_name": "aBé",
            "subtask_index": "01",
        }
        labels = [
            {"name": name, "value": rng.choice(values)}
            for name, values in label_choices.items()
        ]
        return {
            "metric": rng.choice(
                [
                    series.DIRECT_USED,
                    series.IN_POOL_USAGE,
                    series.OUT_POOL_USAGE,
                    "other",
                ]
            ),
            "labels": [
                _inject_nulls(rng, label, 0.08)
                for label in rng.sample(labels, len(labels))
            ],
            "ts": datetime(2025, 3, 1)
            + timedelta(
                seconds=rng.randrange(30) * 15, milliseconds=rng.choice([0, -1, 7])
            ),
            "value": rng.choice([None, NAN, INFINITY, 0, 0.5, 0.899, 0.9, 1]),
        }

    return [generate_sample() for _ in range(1500)]


def _receipts(rng: random.Random, messages: list[dict]) -> list[dict]:
    """Generate ingest receipts, omitting one partition entirely and the latest messages to simulate consumer lag."""
    assigned_messages = [
        row
        for row in messages
        if (row["topic"], row["partition_id"]) != ("auth_events", 1)
    ]
    consumed_messages = [row for row in assigned_messages if row["broker_ts"].hour != 1]
    return [
        row
        | {
            "msg_offset": row["msg_offset"] - (rng.random() < 0.05),
            "processed_time": EPOCH + timedelta(days=day),
        }
        for row in consumed_messages
        for day in rng.choice([[], [1], [1], [1], [1, 1], [1, 2]])
    ]


def _generate_lookup_files() -> list[dict]:
    header = ",".join(SOURCE_TABLES["songs"])
    numeric_fields = "1.5,3,0.5,-7,,120,1999,n/a,2e1"
    records = [
        f"S1,Oda,One,{numeric_fields},Ash",
        f'S2,"Oda, ""the"" band","Two\nTides\r\n2",{numeric_fields},""',
        f'S3, Ur\\sk ,12" single,{numeric_fields},"back\\"',
        "",
        "S4,too,few",
        f"S5,too,many,{numeric_fields},Ash,",
        "#6,Zélo,月,x,3.5,,,,,99999999999,,, ",
        f"S1,Oda,One,{numeric_fields},Ash",
        "," * 12,
    ]
    files = {
        "a.csv": ("songs", "\ufeff" + "\n".join([header, *records])),
        "b.csv": ("songs", "\r\n".join([header, *records, ""])),
        "header only.csv": ("songs", header),
        "empty.csv": ("songs", ""),
        "states.csv": (
            "state_codes",
            '\ufeffcode,name\r\nGH,"Gehl, Isles of"\r\nNA,\r\n \r\ncode,name\r\nIJ,Ijsland',
        ),
        "notes.csv": ("notes", "a,b\n1,2\n"),
    }
    return [
        {"file_name": name, "lookup_name": lookup, "content": content}
        for name, (lookup, content) in files.items()
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {
        "listen_events": _generate_events(rng, 1200),
        "page_view_events": _generate_events(rng, 1200),
        "auth_events": _generate_events(rng, 900),
        "songs": _generate_songs(rng),
        "state_codes": [
            {"state_code": code, "state_name": name} for code, name in STATES.items()
        ],
        "topic_messages": _generate_messages(rng),
        "metric_samples": _generate_metric_samples(rng),
        "lookup_files": _generate_lookup_files(),
        "network_samples": _generate_network_samples(rng),
    }
    return tables | {"ingest_receipts": _receipts(rng, tables["topic_messages"])}
