"""Test that the CLI runs jobs against user-specified paths."""

import shutil

import pytest

from shoptrail.cli import main as cli
from shoptrail.plans.definitions import load_sql_definition
from shoptrail.sources.tables import event_table
from tests.builders import (
    at,
    data_files,
    event_id,
    event_json,
    make_df,
    make_line_rows,
    write_inputs,
)
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def shoptrail(spark, capsys):
    """Return a function that runs a CLI command, passing keyword arguments as options, and returns its stdout."""

    def run_command(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.run(spark, cli.build_parser().parse_args([*args, *flags]))
        return capsys.readouterr().out

    return run_command


def test_streaming_commands_process_backlog(
    spark, shoptrail, sample_dir, tmp_path, entry
):
    (tmp_path / "in").mkdir()
    shutil.copy(f"{sample_dir}/raw_lines.parquet", tmp_path / "in")
    load_options = {
        "table": tmp_path / "events",
        "quarantine": tmp_path / "bad",
        "entry": f"{entry.database}.events",
    }

    # A rerun that has lost its checkpoint must not load duplicate events.
    for checkpoint in ("first", "second"):
        shoptrail(
            "load-arrivals",
            "--catch-up",
            arrivals=tmp_path / "in",
            checkpoint=tmp_path / checkpoint,
            **load_options,
        )
    track_options = {
        "arrivals": tmp_path / "in",
        "checkpoint": tmp_path / "third",
        "output": tmp_path,
    }
    shoptrail("track", "error-alarm", "--catch-up", **track_options)

    events_df = event_table(spark, str(tmp_path / "events")).read()
    alarms_df = spark.read.parquet(str(tmp_path / "alarms"))
    assert_same_rows(events_df, run_sql(sample_dir, load_sql_definition("stream_load")))
    assert_same_rows(
        alarms_df, run_sql(sample_dir, load_sql_definition("stream_error_alarm"))
    )
    assert "alarm_start" in shoptrail("current", "error-alarm", tracked=tmp_path)


def test_missed_file_is_redriven_and_loaded_exactly_once(
    spark, shoptrail, tmp_path, entry
):
    input_paths = {"raw": tmp_path / "raw", "arrivals": tmp_path / "notices"}
    input_paths["raw"].mkdir()
    (tmp_path / "raw/announced.json").write_text(event_json(1))
    (tmp_path / "raw/missed 100%+.json").write_text(event_json(2))
    notification = {"notice_id": 1, "sent_at": at(), "object_keys": ["announced.json"]}
    make_df(spark, "file_notices", [notification]).write.parquet(
        str(input_paths["arrivals"])
    )
    write_inputs(
        tmp_path,
        transform_runs=[
            {"run_id": 1, "notice_id": 1, "started_at": at(), "run_status": "ok"}
        ],
    )

    def load_and_get_event_ids():
        output_paths = {
            name: tmp_path / name for name in ("table", "ledger", "checkpoint")
        }
        shoptrail(
            "load-files",
            "--catch-up",
            entry=f"{entry.database}.{entry.name}",
            **input_paths,
            **output_paths,
        )
        return sorted(row.event_id for row in entry.read().collect())

    assert load_and_get_event_ids() == [event_id(1)]
    for _ in range(2):
        assert "announced 1 files" in shoptrail(
            "redrive", runs=tmp_path / "transform_runs.parquet", **input_paths
        )
        assert load_and_get_event_ids() == [event_id(1), event_id(2)]


def test_flow_and_append_write_to_same_table(spark, shoptrail, tmp_path, entry):
    write_inputs(
        tmp_path, raw_lines=make_line_rows([event_json(search_query="kettle")])
    )
    options = {
        "lines": tmp_path / "raw_lines.parquet",
        "entry": f"{entry.database}.{entry.name}",
    }

    assert "25.0" in shoptrail(
        "flow", delivery_name="first", output=tmp_path / "lake", **options
    )
    shoptrail(
        "append",
        delivery_name="second",
        table=tmp_path / "lake/events",
        fields="search_query",
        **options,
    )

    assert {row.search_query for row in entry.read().collect()} == {None, "kettle"}


def test_requeue_recovers_quarantined_line_and_erase_deletes_its_user(
    shoptrail, tmp_path, entry
):
    write_inputs(
        tmp_path,
        raw_lines=make_line_rows(
            [event_json(1), event_json(2, user_id="gone", device_type="phone")]
        ),
    )
    lake_dir = tmp_path / "lake"
    table_name = f"{entry.database}.{entry.name}"
    shoptrail(
        "flow",
        lines=tmp_path / "raw_lines.parquet",
        delivery_name="first",
        output=lake_dir,
        entry=table_name,
    )

    correction = {"field": "device_type", "wrong": "phone", "right": "mobile"}
    shoptrail(
        "requeue",
        quarantine=lake_dir / "quarantine",
        table=lake_dir / "events",
        entry=table_name,
        **correction,
    )
    assert entry.read().count() == 2

    (tmp_path / "users.txt").write_text("gone\n")
    report = shoptrail(
        "erase",
        users=tmp_path / "users.txt",
        table=lake_dir / "events",
        raw=lake_dir / "raw",
    )
    assert "rewrote 2 folders" in report and entry.read().count() == 1


def test_similar_lists_nearest_products_first(spark, shoptrail, tmp_path):
    embeddings = {"kettle": [1.0, 0.0], "boots": [0.0, 1.0], "teapot": [0.8, 0.6]}
    rows = [
        {"product_id": product_id, "embedding": embedding}
        for product_id, embedding in embeddings.items()
    ]
    make_df(spark, "product_id string, embedding array<float>", rows).write.parquet(
        str(tmp_path / "vectors")
    )
    output = shoptrail("similar", "kettle", embeddings=tmp_path / "vectors")
    assert "kettle" not in output and output.index("teapot") < output.index("boots")


def test_query_prints_results(shoptrail, sample_dir):
    assert "Add to Cart" in shoptrail("query", "conversion_funnel", data=sample_dir)
