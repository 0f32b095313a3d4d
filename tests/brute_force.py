"""In-memory, pure-Python reference implementations of logic that SQL cannot express. They use no Spark code."""

import datetime as dt
import gzip
import json
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from urllib.parse import unquote_plus

from shoptrail.schema import (
    DEVICE_TYPES,
    EVENT_TYPES,
    PRODUCT_EVENT_TYPES,
    TEXT_COLUMNS,
)

_TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)?",
    re.ASCII,
)


class _JsonNumber(str):
    """A JSON number that preserves its original text."""


def parse_line(text: str) -> tuple[dict | None, list[str]]:
    """Return the parsed event (``None`` for a blank or corrupt line) and the line's error codes."""
    if not text.strip(" \t"):
        return None, []
    try:
        payload = json.loads(
            text, parse_constant=int, parse_int=_JsonNumber, parse_float=_JsonNumber
        )
    except ValueError:
        payload = None
    if not isinstance(payload, dict):
        return None, ["CORRUPT"]
    quantity = _parse_number(payload.get("quantity"))
    event = {name: _to_text(payload.get(name)) for name in TEXT_COLUMNS} | {
        "event_timestamp": _parse_timestamp(payload.get("timestamp")),
        "product_price": _parse_number(payload.get("product_price")),
        "quantity": (
            int(quantity)
            if quantity is not None and -(2**31) <= int(quantity) < 2**31
            else None
        ),
    }
    is_product_event = event["event_type"] in PRODUCT_EVENT_TYPES
    rule_results = {
        "V1": re.fullmatch(
            r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
            event["event_id"] or "",
        ),
        "V2": event["event_timestamp"],
        "V3": not is_product_event or (event["product_price"] or 0) > 0,
        "V4": not is_product_event
        or ((event["quantity"] or 0) > 0 and quantity.is_integer()),
        "V5": event["event_type"] in EVENT_TYPES,
        "V6": event["device_type"] in DEVICE_TYPES,
    }
    return event, [code for code, passed in rule_results.items() if not passed]


def decode_file(file: dict) -> str | None:
    try:
        file_bytes = file["file_bytes"]
        return (
            gzip.decompress(file_bytes)
            if file["object_key"].endswith(".gz")
            else file_bytes
        ).decode()
    except (OSError, EOFError, zlib.error, UnicodeDecodeError):
        return None


def file_error_rate(files: list[dict]):
    for file in files:
        text = decode_file(file)
        error_flags = [
            bool(errors) for event, errors in _parse_file_lines(file) if event or errors
        ]
        metrics = {
            "text_bytes": len((text or "").encode()),
            "line_count": len(error_flags),
            "bad_lines": sum(error_flags),
            "error_rate": sum(error_flags) / len(error_flags) if error_flags else None,
        }
        yield {
            "object_key": file["object_key"],
            "readable": text is not None,
            "stored_bytes": len(file["file_bytes"]),
            "alarm": text is None or sum(error_flags) * 20 > len(error_flags),
        } | (dict.fromkeys(metrics) if text is None else metrics)


def raw_file_dates(files: list[dict]):
    for file in files:
        dates = [event["event_timestamp"].date() for event in _parse_dated_events(file)]
        matches = (
            re.fullmatch(r"(year|month|day)=([0-9]+)", segment)
            for segment in file["object_key"].split("/")
        )
        try:
            date, source = (
                dt.date(**{match[1]: int(match[2]) for match in matches if match}),
                "key",
            )
        except (TypeError, ValueError, OverflowError):
            date, source = (dates[0], "first_event") if dates else (None, "none")
        yield {
            "object_key": file["object_key"],
            "file_date": date,
            "date_source": source,
            "dated_events": len(dates),
            "other_day_events": len(dates) - dates.count(date),
        }


def file_transform(files: list[dict], notices: list[dict]):
    notified_keys = {
        unquote_plus(key)
        for notice in notices
        for key in notice["object_keys"] or []
        if key
    }
    for event in (
        event
        for file in files
        if file["object_key"] in notified_keys
        for event in _parse_dated_events(file)
    ):
        row = {
            name: value or {"product_price": 0.0, "quantity": 0}.get(name, "")
            for name, value in event.items()
        }
        timestamp = row["event_timestamp"]
        formats = {
            "hour": "%H",
            "day_of_week": "%A",
            "year": "%Y",
            "month": "%m",
            "day": "%d",
        }
        revenue = (
            row["product_price"] * row["quantity"]
            if row["event_type"] == "purchase"
            else 0.0
        )
        date_fields = {name: timestamp.strftime(fmt) for name, fmt in formats.items()}
        yield row | date_fields | {"date": timestamp.date(), "revenue": revenue}


def redrive_missed_files(files: list[dict], notices: list[dict], runs: list[dict]):
    notice_ids_by_key = defaultdict(set)
    for notice in notices:
        for key in filter(None, notice["object_keys"] or []):
            notice_ids_by_key[unquote_plus(key)].add(notice["notice_id"])
    for file in files:
        notice_ids = notice_ids_by_key[file["object_key"]]
        statuses = {run["run_status"] for run in runs if run["notice_id"] in notice_ids}
        if "ok" not in statuses:
            lines = _parse_file_lines(file)
            yield {
                "object_key": file["object_key"],
                "missed_as": (
                    "failed" if statuses else "pending" if notice_ids else "unannounced"
                ),
                "readable": decode_file(file) is not None,
                "records": len(_parse_dated_events(file)),
                "corrupt_lines": sum(errors == ["CORRUPT"] for _, errors in lines),
                "undated_events": sum(
                    event["event_timestamp"] is None for event, _ in lines if event
                ),
            }


def linked_users(events: list[dict]):
    groups = {
        event["user_id"]: {event["user_id"]} for event in events if event["user_id"]
    }
    first_user_by_session = {}
    for event in events:
        if event["user_id"] and event["session_id"]:
            merged = (
                groups[event["user_id"]]
                | groups[
                    first_user_by_session.setdefault(
                        event["session_id"], event["user_id"]
                    )
                ]
            )
            groups |= dict.fromkeys(merged, merged)
    return [
        {"user_id": user, "group_id": min(group), "group_size": len(group)}
        for user, group in groups.items()
    ]


def page_importance(events: list[dict]):
    paths = [_page_sequence(rows) for rows in _group_by_session(events)]
    pages = {page for path in paths for page in path}
    edges = [(src, dst) for path in paths for src, dst in pairwise(path) if src != dst]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    ranks = {page: 1 / len(pages) for page in pages}
    for _ in range(20):
        dangling_mass = sum(ranks[page] for page in pages if not out_degree[page])
        contributions = {page: dangling_mass / len(pages) for page in pages}
        for src, dst in edges:
            contributions[dst] += ranks[src] / out_degree[src]
        ranks = {page: 0.15 / len(pages) + 0.85 * contributions[page] for page in pages}
    return [
        {
            "page": page,
            "moves_in": in_degree[page],
            "moves_out": out_degree[page],
            "importance": ranks[page],
        }
        for page in pages
    ]


def page_purchase_chance(events: list[dict]):
    transitions = defaultdict(list)
    for rows in _group_by_session(events):
        first_purchase_at = min(
            (
                timestamp
                for timestamp, _, event_type in rows
                if event_type == "purchase"
            ),
            default=None,
        )
        path = _page_sequence(
            [
                row
                for row in rows
                if first_purchase_at is None or row[0] < first_purchase_at
            ]
        )
        for src, dst in pairwise([*path, 1.0 if first_purchase_at else 0.0]):
            transitions[src].append(dst)
    probs = dict.fromkeys(transitions, 0.0)
    for _ in range(20):
        probs = {
            page: sum(probs.get(dst, dst) for dst in targets) / len(targets)
            for page, targets in transitions.items()
        }
    return [
        {"page": page, "step_count": len(targets), "purchase_chance": probs[page]}
        for page, targets in transitions.items()
    ]


def _to_text(value) -> str | None:
    return (
        None
        if value is None
        else value if type(value) is str else _to_compact_json(value)
    )


def _to_compact_json(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(name)}:{_to_compact_json(item)}"
                for name, item in value.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_to_compact_json, value)) + "]"
    return str(value) if isinstance(value, _JsonNumber) else json.dumps(value)


def _parse_number(value) -> float | None:
    is_numeric = isinstance(value, _JsonNumber) or (
        isinstance(value, str) and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value)
    )
    return float(value) if is_numeric and math.isfinite(float(value)) else None


def _parse_timestamp(value) -> dt.datetime | None:
    try:
        timestamp = dt.datetime.fromisoformat(
            value if _TIMESTAMP_PATTERN.fullmatch(value) else ""
        )
        timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or dt.UTC)
        return (
            timestamp.astimezone(dt.UTC)
            if abs(timestamp.utcoffset()) <= dt.timedelta(hours=18)
            else None
        )
    except (TypeError, ValueError, OverflowError):
        return None


def _parse_file_lines(file: dict) -> list[tuple[dict | None, list[str]]]:
    return [parse_line(line) for line in re.split(r"\r?\n", decode_file(file) or "")]


def _parse_dated_events(file: dict) -> list[dict]:
    return [
        event
        for event, _ in _parse_file_lines(file)
        if event and event["event_timestamp"]
    ]


def _group_by_session(events: list[dict]) -> list[list[tuple]]:
    sessions = defaultdict(list)
    for event in events:
        page = re.split("[?#]", event["page_url"] or "")[0]
        if page and event["session_id"] and event["event_timestamp"]:
            sessions[event["session_id"]].append(
                (event["event_timestamp"], page, event["event_type"])
            )
    return list(sessions.values())


def _page_sequence(rows: list[tuple]) -> list[str]:
    return [
        page for _, page in sorted({(timestamp, page) for timestamp, page, _ in rows})
    ]
