"""Tests for loading messages and CSV files into staging and bronze. Corrupted names and payloads are synthetic."""

from __future__ import annotations

import random
from datetime import datetime
from pathlib import Path

import pytest

from tests import brute_force
from tests.compare import assert_rows_equal, read_source_rows, list_parquet_files
from tests.rows import at, make_event, frame, make_message
from tunelake.functions.text import repair_text
from tunelake.plans.staging import bronze, lookups, queries, tables
from tunelake.plans.staging.parsing import stage_events
from tunelake.plans.staging.quarantine import QUARANTINE, find_bad_messages, quarantine
from tunelake.plans.stored import StoredTables
from tunelake.schemas import (
    AUTHS,
    LISTENS,
    PAGE_VIEWS,
    SONGS,
    STATE_CODES,
    TOPICS,
    TOPIC_NAMES,
    columns,
)
from tunelake.sources.csv_files import parse_csv_contents, read_csv_files


@pytest.mark.parametrize("topic", TOPICS, ids=TOPIC_NAMES)
def test_backfill_matches_reference_parser(spark, data_dir, topic):
    start_time = datetime.now()
    staged_df = getattr(queries, f"stage_{topic.name}")(spark, data_dir)
    assert all(
        start_time <= row.processed_time <= datetime.now()
        for row in staged_df.collect()
    )
    staged_df = staged_df.drop("processed_time")
    expected = brute_force.staged_rows(
        read_source_rows(data_dir, "topic_messages"), topic
    )
    assert_rows_equal(
        staged_df, [[row[name] for name in staged_df.columns] for row in expected]
    )


FIELD_PARSING_CASES = [
    ('{"zip": "00501"}', "zip", 501),
    ('{"zip": -7}', "zip", -7),
    ('{"zip": 2147483647}', "zip", 2147483647),
    ('{"zip": 2147483648}', "zip", None),
    ('{"zip": 1.5}', "zip", None),
    ('{"zip": "abc"}', "zip", None),
    ('{"zip": true}', "zip", None),
    ('{"zip": 1, "zip": 2}', "zip", 2),
    ('{"zip": 1, "zip": null}', "zip", None),
    ('{"Zip": 1, "inner": {"zip": 2}}', "zip", None),
    ('{"userId": ""}', "user_id", None),
    ('{"userId": 9223372036854775807}', "user_id", 2**63 - 1),
    ('{"userId": 9223372036854775808}', "user_id", None),
    ('{"sessionid": 4}', "session_id", 4),
    ('{"sessionid": 4, "sessionId": 5}', "session_id", 5),
    ('{"lat": "041.50"}', "lat", 41.5),
    ('{"lat": 4e1}', "lat", 40.0),
    ('{"lat": 7}', "lat", 7.0),
    ('{"lat": "7f"}', "lat", None),
    ('{"lat": "NaN"}', "lat", None),
    ('{"city": 12}', "city", "12"),
    *(
        (f'{{"city": {number}}}', "city", number)
        for number in ("12345678.9", "0.0001", "1.50", "1e400", "-2E-3")
    ),
    (r'{"state": "7 \" 8", "zip": 9, "c\u0069ty": 0.10}', "city", "0.10"),
    (r'{"state": "7 \" 8", "city": 0.10}', "state", '7 " 8'),
    ('{"city": false}', "city", "false"),
    ('{"city": "[old town]"}', "city", "[old town]"),
    ('{"city": ["old town"]}', "city", None),
    ('{"city": {}}', "city", None),
    (' {"city": "{}", "other": null}', "city", "{}"),
    ('{"city": [], "city": "Ash"}', "city", "Ash"),
    ('{"city": "Ash", "city": []}', "city", None),
    ('{"city": "ZÃ©lo"}', "city", "ZÃ©lo"),
    ('{"success": "true"}', "success", True),
    ('{"success": false}', "success", False),
    ('{"success": "yes"}', "success", None),
    ('{"success": 1}', "success", None),
    ('{"ts": 1735689600123}', "ts", at(1, second=0.123)),
    ('{"ts": -1}', "year", 1969),
    ('{"ts": 253402300799999}', "year", 9999),
    ('{"ts": 253402300800000}', "ts", None),
    ('{"ts": 9223372036854775807}', "ts_ms", 2**63 - 1),
    (" {\n} ", "ts", None),
]


def test_invalid_value_becomes_null_without_dropping_row(spark):
    messages = [
        make_message(offset, payload, AUTHS.name)
        for offset, (payload, _, _) in enumerate(FIELD_PARSING_CASES)
    ]
    staged = (
        stage_events(frame(spark, "topic_messages", messages), AUTHS)
        .orderBy("msg_offset")
        .collect()
    )
    assert [
        (payload, name, row[name])
        for row, (payload, name, _) in zip(staged, FIELD_PARSING_CASES, strict=True)
    ] == FIELD_PARSING_CASES


def test_year_one_timestamps_can_be_stored(spark, warehouse):
    messages_df = frame(
        spark, "topic_messages", [make_message(0, {"ts": -62_135_596_800_000})]
    )
    tables.backfill(warehouse, messages_df, LISTENS, "old")
    assert_rows_equal(
        tables.read_ingested(warehouse).selectExpr("year", "unix_millis(ts) = ts_ms"),
        [(1, True)],
    )


REJECTED_PAYLOADS = {
    "empty": [None, "", " \t\r\n"],
    "not_object": ["[]", '[{"ts": 1}]', '"text"', "7", "true", " null "],
    "malformed": [
        "{",
        '{"ts": 1} x',
        "{}{}",
        "{},{}",
        "{}]",
        "{'ts': 1}",
        '{"ts": NaN}',
        '{"ts": 01}',
        '{"ts": 1,}',
    ],
}


def test_every_message_is_either_staged_or_quarantined(spark):
    rejected = [
        (payload, reason)
        for reason, payloads in REJECTED_PAYLOADS.items()
        for payload in payloads
    ]
    payloads = ["{}", *(payload for payload, _ in rejected)]
    messages_df = frame(
        spark,
        "topic_messages",
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    assert_rows_equal(stage_events(messages_df, LISTENS).select("msg_offset"), [(0,)])
    assert_rows_equal(
        find_bad_messages(messages_df).select("payload", "reason"), rejected
    )


def test_backfill_and_quarantine_are_idempotent(spark, warehouse):
    messages = [
        make_message(0, {"ts": at(1)}),
        make_message(1, "{"),
        make_message(2, "{"),
    ]
    for archive_df in (
        frame(spark, "topic_messages", messages[:2]),
        frame(spark, "topic_messages", messages),
    ):
        tables.backfill(warehouse, archive_df, LISTENS, "january")
        quarantine(warehouse, archive_df)
    assert_rows_equal(tables.read_ingested(warehouse).select("msg_offset"), [(0,)])
    assert_rows_equal(
        warehouse.table(QUARANTINE).read().select("msg_offset"), [(1,), (2,)]
    )
    assert Path(
        warehouse.root, "STAGING/listen_events/year=2025/month=1/day=1"
    ).is_dir()


def test_text_repair(spark):
    repairs = {
        r"Br\xc3\xa9l": "Brél",
        "BrÃ©l": "Brél",
        r"\303\251": "é",
        r"a\"b\\c\n": 'a"b\\c\n',
    }
    repairs |= {
        r"a\N{LINE FEED}b": "a\nb",
        r"\N{dc1}\N{SP}": "\x11 ",
        r"\xc2\N{NBSP}": "\xa0",
    }
    unchanged = [
        "Brél",
        r"bad\xff",
        "日本",
        "lone\\",
        r"AC\DC",
        r"cut\x4",
        r"\u65e5",
        " plain ",
        "",
        None,
    ]
    expected = [*repairs.items(), *zip(unchanged, unchanged)]
    names_df = spark.createDataFrame(expected, "name string, expected string")
    assert_rows_equal(names_df.select("name", repair_text("name")), expected)


def test_text_repair_matches_python_codecs_on_random_escapes(spark):
    parts = [
        *"\\\\\\xuUN{}abfnrtv'\"\n\r 0178cé%Ã©\x00\x80\xa0\xc0\xe2\xed\xf0\xf4\x90日",
        "\U0001f3b5",
    ]
    parts += [
        r"\xc3",
        r"\xA9",
        r"\u00c3",
        r"\u0100",
        r"\U000000a9",
        r"\UFFFFFFFF",
        r"\xf0\x9f\x8e\xb5",
    ]
    parts += [r"\303", r"\251", r"\400", r"\0"]
    parts += [
        r"\N{AMPERSAND}",
        r"\N{copyright sign}",
        r"\N{SNOWMAN}",
        r"\N{}",
        r"\N{NO SUCH NAME}",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(1, 6))) for _ in range(60_000)
    ] + [r"\xc3\xa9 " * 50_000]
    expected = [(text, brute_force.repaired(text)) for text in texts]
    assert sum(text != repaired for text, repaired in expected) > 2000
    plays_df = frame(spark, LISTENS.name, [{"artist": text} for text in texts])
    assert_rows_equal(plays_df.select("artist", repair_text("artist")), expected)


def test_repaired_copy_changes_only_artist_and_song(spark, warehouse):
    corrupted = make_event(at(1), artist="BrÃ©l", song=r"\xc3\xa9", city="BrÃ©l")
    tables.write_repaired_copy(
        warehouse, frame(spark, LISTENS.name, [corrupted] * 2), LISTENS
    )
    expected = frame(
        spark, LISTENS.name, [corrupted | {"artist": "Brél", "song": "é"}] * 2
    )
    assert_rows_equal(warehouse.table(tables.repaired_table(LISTENS)).read(), expected)


def test_lookup_files_match_reference_csv_parser(spark, data_dir):
    loaded_df = queries.load_lookup_files(spark, data_dir)
    expected = [
        [(file | record).get(name) for name in loaded_df.columns]
        for file in read_source_rows(data_dir, "lookup_files")
        if file["lookup_name"] in lookups.LOOKUPS
        for record in brute_force.parse_csv_records(
            file["content"], lookups.LOOKUPS[file["lookup_name"]]
        )
        if record
    ]
    assert_rows_equal(loaded_df, expected)


def test_csv_parses_only_decimal_literals_as_numbers(spark):
    cases = {
        "7f": None,
        "12d": None,
        "0x1p3": None,
        "7": 7.0,
        "-.5": -0.5,
        " 2e1 ": 20.0,
    }
    content = "text,number\n" + "".join(f"{text},{text}\n" for text in cases)
    parsed_df = parse_csv_contents(
        frame(spark, "lookup_files", [{"content": content}]),
        columns("text string, n double"),
    )
    assert_rows_equal(parsed_df.select("text", "n"), cases.items())


def test_read_csv_files_matches_parse_csv_contents(spark, data_dir, tmp_path):
    files = [
        file
        for file in read_source_rows(data_dir, "lookup_files")
        if file["lookup_name"] == "songs"
    ]
    for file in files:
        (tmp_path / file["file_name"]).write_bytes(file["content"].encode())
    loaded_df = read_csv_files(spark, str(tmp_path), SONGS)
    assert_rows_equal(
        loaded_df, parse_csv_contents(frame(spark, "lookup_files", files), SONGS)
    )


def test_load_lookup_overwrites_table_and_rejects(spark, warehouse, tmp_path):
    def load_csv(name, content):
        (tmp_path / name).write_text(content, encoding="utf-8-sig")
        lookups.load_lookup(
            warehouse,
            "state_codes",
            read_csv_files(spark, str(tmp_path / name), STATE_CODES),
        )

    states = warehouse.table(lookups.lookup_table("state_codes"))
    rejects = warehouse.table(lookups.rejects_table("state_codes"))
    load_csv("old.csv", "code,name\nAB,Abland\nCD,Cedia,extra\n")
    assert_rows_equal(states.read(), [("old.csv", "AB", "Abland")])
    assert_rows_equal(rejects.read(), [("old.csv", "CD,Cedia,extra")])
    load_csv("new.csv", "code,name\nEF,Efton\n")
    assert_rows_equal(states.read(), [("new.csv", "EF", "Efton")])
    assert_rows_equal(rejects.read(), [])


def test_seed_state_codes_loads_bundled_list(spark, warehouse):
    lookups.seed_state_codes(warehouse)
    states = dict(
        warehouse.table(lookups.lookup_table("state_codes"))
        .read()
        .drop("file_name")
        .collect()
    )
    assert (len(states), states["AK"], states["WY"]) == (57, "Alaska", "Wyoming")


def test_bronze_deduplicates_events_without_mixing_rows(spark, warehouse):
    original = make_event(at(1), level="paid", city="Elm")
    duplicates = [
        original | {"level": None, "city": "Ash"},
        original,
        original | {"level": "free", "processed_time": at(9)},
    ]
    bronze.build_bronze(
        warehouse, {name: frame(spark, name, duplicates) for name in TOPIC_NAMES}
    )
    for topic in TOPICS:
        assert_rows_equal(
            warehouse.table(bronze.bronze_table(topic)).read(),
            frame(spark, topic.name, [original]),
        )


def test_bronze_merge_includes_backfill_behind_high_water_mark(spark, warehouse):
    def merge():
        return bronze.merge_into_bronze(
            warehouse, LISTENS, *StoredTables(warehouse).for_load(LISTENS.name, 0)
        )

    staging = warehouse.table(tables.staging_table(LISTENS))
    for delivery_id, timestamp in (("quick", at(9)), ("slow", at(8))):
        staging.deliver(
            frame(spark, LISTENS.name, [make_event(timestamp)]), delivery_id
        )
        assert merge()
    assert not merge()
    assert_rows_equal(
        warehouse.table(bronze.bronze_table(LISTENS)).read().select("ts"),
        [(at(8),), (at(9),)],
    )


def test_bronze_merge_appends_late_events_to_date_partition_without_rewriting_files(
    spark, warehouse
):
    table = warehouse.table(bronze.bronze_table(PAGE_VIEWS))
    initial = [make_event(at(1)), make_event(at(2))]
    late = [
        make_event(at(1, 5), processed_time=at(9)),
        make_event(at(2), processed_time=at(9)),
    ]
    assert bronze.merge_into_bronze(
        warehouse, PAGE_VIEWS, frame(spark, PAGE_VIEWS.name, initial)
    )
    files_before = list_parquet_files(table)
    assert bronze.merge_into_bronze(
        warehouse, PAGE_VIEWS, frame(spark, PAGE_VIEWS.name, initial + late)
    )
    assert not bronze.merge_into_bronze(
        warehouse, PAGE_VIEWS, frame(spark, PAGE_VIEWS.name, initial + late)
    )
    assert {file.parent.name for file in files_before ^ list_parquet_files(table)} == {
        "event_date=2025-01-01"
    }
    assert_rows_equal(table.read(), frame(spark, PAGE_VIEWS.name, initial + late[:1]))
