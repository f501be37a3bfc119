from __future__ import annotations

from itertools import count
from pathlib import Path
from threading import Timer
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from loanbook.session import create_local_dataframe
from loanbook.storage.runs import RunLog
from loanbook.storage.scratch import materialized
from loanbook.storage.table import Table
from loanbook.storage.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.stops import InjectedFailure, stopping

COLUMNS = {"id": "int", "year": "int", "month": "string"}
PARTITION_COLUMNS = ["year", "month"]
EXISTING_ROWS = [(1, 2020, "a"), (2, 2020, "b"), (3, 2021, "a"), (4, 2022, "a")]
NEW_ROWS = [(9, 2020, "a"), (8, 2023, "c")]


@pytest.fixture
def frame(spark):
    return lambda rows: create_local_dataframe(
        spark, rows, "id int, year int, month string"
    )


@pytest.fixture
def make_table(location, frame):
    def create_table(name, rows):
        table = Table(location / name).create(COLUMNS, PARTITION_COLUMNS)
        table.append(frame(rows))
        return table

    return create_table


def get_data_file_mtimes(table: Table, partition_dir: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(table.location.uri, partition_dir).rglob("*.parquet")
    }


def test_new_table_is_empty_with_declared_schema(location):
    df = Table(location / "t").create(COLUMNS, PARTITION_COLUMNS).read()
    assert dict(df.dtypes) == COLUMNS and df.isEmpty()


def test_replace_partitions_drops_stale_months_and_preserves_other_years(
    make_table, frame
):
    table = make_table("t", EXISTING_ROWS)
    original_mtimes = get_data_file_mtimes(table, "year=2022")
    table.replace_partitions(frame(NEW_ROWS), [2020, 2021])
    assert_same_rows(table.read(), [(9, 2020, "a"), (4, 2022, "a")])
    assert (
        original_mtimes and get_data_file_mtimes(table, "year=2022") == original_mtimes
    )


def test_arbitrary_string_partition_values_round_trip(make_table):
    months = [
        None,
        "",
        " ",
        "a/b=c",
        "..",
        "_x",
        "é",
        "x" * 400,
        "__HIVE_DEFAULT_PARTITION__",
        "~other",
        "007",
        "7",
    ]
    rows = [(row_id, 2020, month) for row_id, month in enumerate(months)]
    table = make_table("t", rows)
    assert_same_rows(table.read(), rows)
    assert table.read().where(F.col("month") == "").count() == 1


def test_append_with_change_id_is_idempotent(make_table, frame):
    table = make_table("t", EXISTING_ROWS)
    for _ in range(2):
        table.append(frame(NEW_ROWS), change="batch-1")
    assert_same_rows(table.read(), EXISTING_ROWS + NEW_ROWS)
    assert table.version() == 2


@pytest.mark.parametrize(
    ("write", "expected"),
    [
        (
            lambda table, source: table.append(source.read(), "job"),
            EXISTING_ROWS + NEW_ROWS,
        ),
        (
            lambda table, source: table.overwrite(
                source.read(), "job", PARTITION_COLUMNS
            ),
            NEW_ROWS,
        ),
        (
            lambda table, source: table.replace_partitions(
                source.read(), [2020, 2021, 2023], "job"
            ),
            EXISTING_ROWS[3:] + NEW_ROWS,
        ),
    ],
    ids=["append", "overwrite", "replace"],
)
def test_write_commits_exactly_once_despite_failure_at_each_step(
    make_table, write, expected
):
    table = make_table("t", EXISTING_ROWS)
    source = make_table("source", NEW_ROWS)
    failure_count = 0
    while not table.has_applied("job"):
        # Retries start from scratch until pending.json is written; after that, each retry advances by one rename.
        max_renames = (
            1
            if (table.location.parent / "_changes/t/pending.json").exists()
            else failure_count
        )
        rename_counter = count()
        try:
            with stopping(lambda _: next(rename_counter) >= max_renames):
                write(Table(table.location), source)
        except InjectedFailure:
            failure_count += 1
    assert failure_count >= 4
    assert_same_rows(table.read(), expected)


def test_read_waits_for_partition_swap_and_never_sees_partial_data(
    make_table, frame, location
):
    table = make_table("t", EXISTING_ROWS)
    with stopping(
        lambda path: path.endswith("/t/year=2020") and "previous" not in path
    ), pytest.raises(InjectedFailure):
        table.replace_partitions(frame(NEW_ROWS), [2020])
    with patch("loanbook.storage.table.SWAP_WAIT_SECONDS", 0), pytest.raises(
        RuntimeError, match="middle of a change"
    ):
        table.read()
    Timer(0.5, Warehouse(location).recover).start()
    assert_same_rows(table.read([2020]), NEW_ROWS[:1])


def test_rejects_schema_mismatches_and_non_table_directories(
    spark, location, make_table, frame
):
    table = make_table("t", EXISTING_ROWS)
    with pytest.raises(ValueError, match="other columns"):
        table.create({"id": "bigint"})
    with pytest.raises(ValueError, match="types"):
        table.append(frame(NEW_ROWS).withColumn("id", F.lit("text")))

    (location / "foreign" / "notes.json").write_json("keep me")
    with pytest.raises(FileExistsError):
        Table(location / "foreign").overwrite(spark.range(1))


def test_run_log_tracks_run_until_finished(location):
    run = RunLog(location).begin(years=[2020])
    assert RunLog(location).unfinished() == run
    RunLog(location).finish(run)
    assert RunLog(location).unfinished() is None


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with materialized(spark, spark.range(3)) as df:
        files = [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]
        assert df.count() == 3
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        path.is_relative_to(checkpoint_dir.removeprefix("file:")) and not path.exists()
        for path in files
    )
