"""Test data builders. All IDs, addresses and malformed lines are synthetic."""

import datetime as dt
import json
import uuid
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.sources.inputs import INPUT_SCHEMAS

BASE_TIMESTAMP = dt.datetime(2026, 1, 1, tzinfo=dt.UTC)


def at(**offset: float) -> dt.datetime:
    return BASE_TIMESTAMP + dt.timedelta(**offset)


def event_id(number: int) -> str:
    return str(uuid.UUID(int=number))


def event(number: int = 1, **fields) -> dict:
    """Build a ``shop_events`` row for a valid purchase, with ``fields`` overriding the defaults."""
    return {
        "event_id": event_id(number),
        "event_type": "purchase",
        "event_timestamp": BASE_TIMESTAMP,
        "user_id": "user_7",
        "session_id": "session_7",
        "page_url": "https://shop.example/checkout",
        "product_id": "prod_7",
        "product_name": "Kettle",
        "product_category": "Kitchen",
        "product_price": 12.5,
        "quantity": 2,
        "device_type": "mobile",
        "browser": "Otter",
        "country": "Freedonia",
        "city": "Port Town",
        "arrived_at": BASE_TIMESTAMP,
    } | fields


def event_json(number: int = 1, **fields) -> str:
    """Build the same purchase as :func:`event` as a raw JSON line, with synthetic PII fields."""
    payload = {
        name: value
        for name, value in event(number).items()
        if name not in ("event_timestamp", "arrived_at")
    }
    pii_fields = {"ip_address": "192.0.2.17", "email": "someone@mail.example"}
    return json.dumps(
        payload | {"timestamp": "2026-01-01T00:00:00Z"} | pii_fields | fields
    )


def make_line_rows(
    texts: Iterable[str], arrived_at: dt.datetime = BASE_TIMESTAMP, first_id: int = 1
) -> list[dict]:
    numbered_lines = enumerate(texts, first_id)
    return [
        {"line_id": line_id, "arrived_at": arrived_at, "line_text": text}
        for line_id, text in numbered_lines
    ]


def make_arrow_table(schema: StructType | str, rows: list[dict]) -> pa.Table:
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return pa.Table.from_pylist(rows, to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is an input table name or a DDL string."""
    return spark.createDataFrame(
        make_arrow_table(INPUT_SCHEMAS.get(schema, schema), rows)
    )


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Tables not given are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def data_files(folder: Path | str) -> dict[str, bytes]:
    """Return the contents of each file under ``folder`` by relative path, skipping hidden and metadata files."""
    root = Path(str(folder).removeprefix("file:"))
    rel_paths = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    return {
        str(path): (root / path).read_bytes()
        for path in rel_paths
        if not any(part[0] in "_." for part in path.parts)
    }
