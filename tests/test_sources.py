"""Tests for release ingestion. All archives and lines built here, including the corrupt ones, are synthetic."""

from __future__ import annotations

from operator import itemgetter

import pytest

from loanbook.plans import queries as jobs
from loanbook.plans.load import load_archives, load_text_folder
from loanbook.schemas import LAYOUTS, ORIGINATION, PERFORMANCE, Vintage
from loanbook.settings import RUN_DATE
from loanbook.sources import queries
from loanbook.sources.archives import Delivery, read_archive_files
from loanbook.sources.unzip import BLOCK_BYTES
from tests import brute_force
from tests.compare import assert_same_rows
from tests.portfolios import (
    make_archive,
    as_tuples,
    download,
    loan,
    read_rows,
    report,
    to_frame,
    to_line,
    make_zip,
)

LOANS_FILE = "historical_data_2021Q1.txt"
REPORTS_FILE = "historical_data_time_2021Q1.txt"
VALID_ARCHIVE = make_archive("2021Q1", [loan("A"), loan("B")], [report("A", "202103")])


def make_delivery(spark, downloads, vintages=None) -> Delivery:
    return Delivery(to_frame(spark, "release_archives", downloads), vintages)


def test_validation_classifies_each_archive_defect(spark):
    cases = [
        (None, "bad_signature", None),
        (b"", "bad_signature", None),
        (b"<html>Please sign in</html>", "bad_signature", None),
        (make_zip({}), "bad_signature", None),
        (b"PK\x03\x04" + make_zip({}), "corrupt", None),
        (VALID_ARCHIVE[:-30], "corrupt", None),
        (VALID_ARCHIVE[:60] + b"\0\0\0" + VALID_ARCHIVE[63:], "corrupt", None),
        (make_zip({LOANS_FILE: "x"}), "incomplete", 1),
        (make_zip({LOANS_FILE: "", f"inner/{REPORTS_FILE}": ""}), "incomplete", 2),
        (make_archive("2021Q2", [], []), "incomplete", 2),
        (make_zip({LOANS_FILE: "", REPORTS_FILE: "", "notes.txt": "x"}), "valid", 3),
        (VALID_ARCHIVE, "valid", 2),
    ]
    downloads = [
        download(download_id, 1, "2021Q1", content)
        for download_id, (content, _, _) in enumerate(cases)
    ]
    expected = [
        (download_id, 1, status, members, download_id == 10)
        for download_id, (_, status, members) in enumerate(cases)
    ]
    result_df = make_delivery(spark, downloads[::-1]).validation()
    assert_same_rows(
        result_df.select("download_id", "archive_id", "status", "members", "chosen"),
        expected,
    )


def test_archive_validation_matches_brute_force(spark, large_folder):
    downloads = read_rows(large_folder, "release_archives")
    chosen_ids = {
        row["download_id"] for row in brute_force.first_valid_downloads(downloads)
    }
    expected = [
        (
            row["download_id"],
            row["archive_id"],
            *brute_force.verdict(row),
            row["download_id"] in chosen_ids,
        )
        for row in downloads
    ]
    assert_same_rows(queries.archive_validation(spark, large_folder), expected)


def test_download_retries_match_brute_force(spark, large_folder):
    downloads = sorted(
        read_rows(large_folder, "release_archives"), key=itemgetter("download_id")
    )
    expected = []
    for archive_id, attempts in brute_force.group_rows(
        downloads, itemgetter("archive_id")
    ).items():
        if failures := [
            status
            for status, _ in map(brute_force.verdict, attempts)
            if status != "valid"
        ]:
            counts = (len(attempts), len(failures))
            recovered = len(failures) < len(attempts)
            expected.append(
                (
                    archive_id,
                    *brute_force.vintage_of(attempts[0]),
                    *counts,
                    failures[-1],
                    recovered,
                )
            )
    assert expected
    assert_same_rows(queries.download_retries(spark, large_folder), expected)


def test_delivery_reports_missing_and_invalid_archives(spark, caplog):
    downloads = [
        download(1, 1, "2021Q1", VALID_ARCHIVE),
        download(2, 2, "2021Q1", None),
        download(3, 2, "2021Q1", VALID_ARCHIVE[:-9]),
    ]
    delivery = make_delivery(spark, downloads, [Vintage(2021, 1), Vintage(2021, 2)])
    assert delivery.problems() == [
        "2021Q2 has no archive",
        "2021Q1 has 1 archive(s) without a valid download",
    ]
    assert_same_rows(delivery.retries(), [(2, 2021, 1, 2, 2, "corrupt", False)])
    delivery.log_problems()
    assert "Archive 2 of 2021Q1 has no valid download" in caplog.messages


def test_zip_files_are_streamed_from_their_paths(spark, tmp_path):
    for folder, content in {
        "100% sound": VALID_ARCHIVE,
        "cut": VALID_ARCHIVE[:-9],
        "page": b"<html>",
    }.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "historical_data_2021Q1.zip").write_bytes(content)
    downloads_df = read_archive_files(spark, str(tmp_path))
    assert "binary" not in dict(downloads_df.dtypes).values()
    assert_same_rows(
        Delivery(downloads_df).validation().select("status"),
        [("valid",), ("corrupt",), ("bad_signature",)],
    )
    with Delivery(downloads_df).rows(LAYOUTS, RUN_DATE) as dfs_by_layout:
        assert [dfs_by_layout[layout].count() for layout in LAYOUTS] == [2, 1]


@pytest.mark.parametrize(
    ("layout", "query"),
    [
        (ORIGINATION, jobs.load_archives_origination),
        (PERFORMANCE, jobs.load_archives_performance),
    ],
)
def test_archive_load_matches_brute_force(spark, sample_folder, layout, query):
    expected = brute_force.expected_loaded_rows(
        read_rows(sample_folder, "release_archives"), layout, RUN_DATE
    )
    assert_same_rows(query(spark, sample_folder), as_tuples(expected, layout))


@pytest.mark.parametrize("layout", LAYOUTS, ids=repr)
def test_parses_malformed_and_unicode_lines_in_archive(spark, messy_folder, layout):
    lines = [row["line"] for row in read_rows(messy_folder, "release_lines")]
    text = "\r\n".join(
        [*lines, "\u00a0Crédit Élan| 7 |x\u3000", "#1|2", "x\u2028y\x0bz|1"]
    )
    downloads = [
        download(1, 1, "2021Q1", make_zip({LOANS_FILE: text, REPORTS_FILE: text}))
    ]
    expected = brute_force.expected_loaded_rows(downloads, layout, RUN_DATE)
    with make_delivery(spark, downloads).rows(LAYOUTS, RUN_DATE) as dfs_by_layout:
        assert_same_rows(dfs_by_layout[layout], as_tuples(expected, layout))


def test_reads_all_lines_from_multi_block_archive_member(spark):
    reports = [
        report(f"é{number}" * 40, "202103", date=RUN_DATE) for number in range(9_000)
    ]
    assert sum(len(to_line(row, PERFORMANCE)) for row in reports) > 2 * BLOCK_BYTES
    delivery = make_delivery(
        spark, [download(1, 1, "2021Q1", make_archive("2021Q1", [], reports))]
    )
    with delivery.rows([PERFORMANCE], RUN_DATE) as dfs_by_layout:
        assert_same_rows(dfs_by_layout[PERFORMANCE], as_tuples(reports, PERFORMANCE))


def test_reload_overwrites_only_the_loaded_quarter(spark, warehouse):
    table = warehouse.audit(ORIGINATION)
    table.append(
        to_frame(
            spark,
            table.name,
            [loan("old"), loan("failed", quarter=2), loan("other", year=2020)],
        )
    )
    delivery = make_delivery(
        spark, [download(1, 1, "2021Q1", VALID_ARCHIVE), download(2, 2, "2021Q2", None)]
    )
    for _ in range(2):
        load_archives(delivery, {ORIGINATION: table}, RUN_DATE)
    assert_same_rows(
        table.read().select("loan_num"), [("A",), ("B",), ("failed",), ("other",)]
    )


def test_text_folder_round_trip(warehouse, tmp_path):
    rows_by_layout = {
        ORIGINATION: [
            loan("A", seller_name="Crédit Élan", date=RUN_DATE),
            loan(None, upb=2**62 + 1, date=RUN_DATE),
        ],
        PERFORMANCE: [
            report("A", "202103", date=RUN_DATE),
            *[report("A", None, None, date=RUN_DATE)] * 2,
        ],
    }
    input_dir = tmp_path / "files" / "unpacked"
    input_dir.mkdir(parents=True)
    for layout, layout_rows in rows_by_layout.items():
        text = "\r\n\n".join(to_line(row, layout) for row in layout_rows)
        for suffix in ("2021Q1.txt", "2021Q1.txt.bak", "2021Q5.txt"):
            (input_dir / f"{layout.file_prefix}{suffix}").write_text(
                text, encoding="utf-8"
            )
    for layout, layout_rows in rows_by_layout.items():
        table = warehouse.audit(layout)
        assert load_text_folder(str(input_dir.parent), layout, table, RUN_DATE) == [
            Vintage(2021, 1)
        ]
        assert_same_rows(table.read(), as_tuples(layout_rows, layout))
        assert table.location.contains(f"year=2021/{layout.partition_by[1]}=202103")
