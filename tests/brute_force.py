"""Naive row-by-row reference implementations for results that can't be expressed in SQL."""

from __future__ import annotations

import csv
import io
import json
import math
import re
import warnings
from collections.abc import Hashable, Iterable, Iterator, Sequence
from datetime import datetime, timedelta

import numpy as np

from tunelake.schemas import Columns, Topic, json_key

_INTEGER_BITS = {"int": 32, "bigint": 64}


def repaired(text: str | None) -> str | None:
    if text is None:
        return None
    try:
        raw_bytes = text.encode("latin-1")
        with warnings.catch_warnings(action="ignore"):
            unescaped = raw_bytes.decode("unicode_escape")
        original_bytes = unescaped.encode("latin-1")
        return original_bytes.decode("utf-8")
    except ValueError:
        return text


def parse_typed_value(text: object, data_type: str) -> object:
    """Parse text as the given column type, returning None if it is invalid."""
    if isinstance(text, bool):
        text = json.dumps(text)
    if not isinstance(text, str):
        return None
    if data_type == "string":
        return text
    if data_type == "boolean":
        return {"true": True, "false": False}.get(text)
    if data_type == "double":
        is_number = re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text)
        return float(text) if is_number and math.isfinite(float(text)) else None
    limit = 2 ** (_INTEGER_BITS[data_type] - 1)
    return (
        int(text)
        if re.fullmatch("-?[0-9]+", text) and -limit <= int(text) < limit
        else None
    )


def parse_json_object(payload: str | None) -> dict | None:
    """Parse a single JSON object, keeping numbers as strings. Return None for any other payload."""
    try:
        parsed = json.loads(
            payload or "", parse_int=str, parse_float=str, parse_constant=int
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def staged_rows(messages: Iterable[dict], topic: Topic) -> Iterator[dict]:
    for message in messages:
        if (
            message["topic"] != topic.name
            or (payload := parse_json_object(message["payload"])) is None
        ):
            continue
        row = {
            name: parse_typed_value(payload.get(json_key(name)), data_type)
            for name, data_type in (topic.fields | {"ts": "bigint"}).items()
        }
        if row["session_id"] is None:
            row["session_id"] = parse_typed_value(payload.get("sessionid"), "bigint")
        try:
            ts = datetime(1970, 1, 1) + timedelta(milliseconds=row["ts"])
        except (TypeError, OverflowError):
            ts = None
        date_parts = {
            part: getattr(ts, part, None) for part in ("year", "month", "day", "hour")
        }
        repaired_fields = {name: repaired(row[name]) for name in topic.repaired}
        yield message | row | repaired_fields | date_parts | {
            "ts": ts,
            "ts_ms": row["ts"],
        }


def parse_csv_records(content: str, schema: Columns) -> Iterator[dict | None]:
    """Yield each CSV record as a typed row, or None if it has the wrong number of fields."""
    records = [
        fields
        for fields in csv.reader(
            io.StringIO(content.removeprefix("\ufeff"), newline="")
        )
        if fields
    ]
    for fields in records[1:]:
        row = {
            name: parse_typed_value(field or None, data_type)
            for (name, data_type), field in zip(schema.items(), fields)
        }
        yield row if len(fields) == len(schema) else None


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def _build_transition_matrix(
    nodes: Sequence[Hashable], edges: Iterable[tuple]
) -> np.ndarray:
    """Return the row-normalised edge weight matrix; the last column is for edges with a null target."""
    node_index = {node: index for index, node in enumerate([*nodes, None])}
    weights = np.zeros((len(nodes), len(node_index)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    return weights / np.maximum(weights.sum(axis=1, keepdims=True), 1e-300)


def page_rank(
    nodes: Sequence[Hashable], edges: Iterable[tuple], damping: float = 0.85
) -> dict:
    transitions = _build_transition_matrix(nodes, edges)[:, :-1]
    transitions[transitions.sum(axis=1) == 0] = 1 / len(nodes)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        scores = (1 - damping) / len(nodes) + damping * scores @ transitions
    return dict(zip(nodes, scores))


def hitting_probability(
    nodes: Sequence[Hashable], edges: Iterable[tuple], goals: Iterable[Hashable]
) -> dict:
    """Return each node's probability of reaching a goal within 2**40 steps, with goals as absorbing states."""
    transitions = _build_transition_matrix(nodes, edges)[:, :-1]
    is_goal = np.array([node in set(goals) for node in nodes])
    transitions[is_goal] = np.eye(len(nodes))[is_goal]
    return dict(zip(nodes, np.linalg.matrix_power(transitions, 2**40) @ is_goal))
