"""Test data builders. All loans, lenders, pages and corrupt files here are synthetic."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loanbook.schemas import ORIGINATION, PERFORMANCE, Layout
from loanbook.sources.tables import SCHEMAS

LOAD_DATE = date(2024, 9, 3)
NOON = datetime(2024, 12, 1, 12, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def to_arrow(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Convert rows to an Arrow table with the named input table's schema. Missing values become null."""
    fields = (field.replace("`", "").split() for field in SCHEMAS[table].split(","))
    return pa.Table.from_pylist(
        list(rows), pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in fields])
    )


def to_frame(spark: SparkSession, table: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows))


def as_tuples(rows: Iterable[Mapping], layout: Layout) -> list[tuple]:
    return [tuple(map(row.get, layout.columns)) for row in rows]


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(to_arrow(name, tables.get(name, ())), folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def loan(loan_num: str | None, **values: object) -> dict:
    """Build an origination row whose defaults pass every column test. ``values`` overrides the defaults."""
    terms = {
        "credit_score": 720,
        "upb": 100_000,
        "int_rate": 6.0,
        "loan_term": 360,
        "first_payment_month": "202103",
    }
    return {
        "loan_num": loan_num,
        **terms,
        "year": 2021,
        "quarter": 1,
        "date": LOAD_DATE,
        **values,
    }


def report(
    loan_num: str | None, month: str | None, status: str | None = "0", **values: object
) -> dict:
    """Build a performance row for an active loan."""
    base_fields = {
        "loan_num": loan_num,
        "month_reporting": month,
        "current_delinquency_status": status,
    }
    amounts = {
        "current_actual_upb": 90_000.0,
        "curr_int_upb": 90_000.0,
        "current_int_rate": 6.0,
    }
    return {
        **base_fields,
        **amounts,
        "year": 2021,
        "quarter": 1,
        "date": LOAD_DATE,
        **values,
    }


def monthly_reports(
    loan_num: str, statuses: Iterable[str | None], since: int = 2021, **values: object
) -> list[dict]:
    """Build one performance row per status, in consecutive months starting in January of the year ``since``."""
    months = (f"{since + offset // 12}{offset % 12 + 1:02d}" for offset in count())
    return [report(loan_num, next(months), status, **values) for status in statuses]


def page(poll_id: int, *quarters: str, **values: object) -> dict:
    """Build a download page row that links to the given quarters, polled ``poll_id`` hours after `NOON`."""
    links = "".join(
        f'<a href="download.php?f=historical_data_{quarter}&s=1">zip</a>'
        for quarter in quarters
    )
    return {
        "poll_id": poll_id,
        "polled_at": NOON + timedelta(hours=poll_id),
        "html": f"<p>{links}</p>",
        **values,
    }


def to_line(row: Mapping, layout: Layout) -> str:
    return "|".join(
        "" if row.get(name) is None else str(row[name]) for name in layout.fields
    )


def make_zip(members: Mapping[str, str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_archive(
    vintage: str, loans: Iterable[Mapping], reports: Iterable[Mapping]
) -> bytes:
    """Build a valid ZIP archive with the origination and performance files for a vintage such as ``2021Q1``."""
    rows_by_layout = {ORIGINATION: loans, PERFORMANCE: reports}
    return make_zip(
        {
            f"{layout.file_prefix}{vintage}.txt": "\n".join(
                to_line(row, layout) for row in rows
            )
            for layout, rows in rows_by_layout.items()
        }
    )


def download(
    download_id: int, archive_id: int, vintage: str, content: bytes | None
) -> dict:
    ids = {"download_id": download_id, "archive_id": archive_id}
    return {
        **ids,
        "file_name": f"historical_data_{vintage}.zip",
        "fetched_at": NOON,
        "content": content,
    }


def messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a small portfolio with frequent nulls, duplicates, restatements, reporting gaps and unknown codes.

    The keys are skewed: ``L001`` has a third of the performance rows, and ``L002`` a third of the origination rows.
    """
    rng = Random(seed)
    loan_nums = [f"L{i:03d}" for i in range(70)]
    vintages = {
        loan_num: {"year": rng.choice([2013, 2014, 2020]), "quarter": rng.randint(1, 4)}
        for loan_num in loan_nums
    }
    vintages["L001"]["year"] = vintages["L002"]["year"] = 2013

    origination_keys = [
        *loan_nums[:-4],
        *rng.choices(loan_nums[:-4], k=12),
        *["L002"] * 40,
    ]
    loans = _add_dirty_rows(
        rng,
        [
            _random_loan(rng, loan_num, loan_nums) | vintages[loan_num]
            for loan_num in origination_keys
        ],
    )
    performance_keys = [*loan_nums[1:], *["L001"] * 35]
    reports = _add_dirty_rows(
        rng,
        [
            row | vintages[loan_num]
            for loan_num in performance_keys
            for row in _random_history(rng, loan_num)
        ],
    )
    reports += [report("L001", "202106", "1", **vintages["L001"])] * 45
    return {
        "raw_origination": loans,
        "raw_performance": reports,
        "audit_origination": _next_release(
            rng, loans, {"dti": 12.0, "seller_name": "x ", "upb": None}
        ),
        "audit_performance": _next_release(
            rng, reports, {"eltv": 1.0, "ddlpi": "", "month_reporting": "202401"}
        ),
        "release_lines": _random_lines(
            rng, {ORIGINATION: loans, PERFORMANCE: reports[:250]}
        ),
        "download_pages": [
            page(1, "2019Q4", "2020Q1", "2019Q4"),
            page(2, html=None),
            page(3, "2021Q2", "2020Q9", polled_at=NOON + timedelta(days=9)),
            page(4, "2021Q3", polled_at=NOON + timedelta(days=9)),
            page(
                5,
                "2020Q1",
                html="download.php?f=historical_data_time_2030Q1 downloadXphp?f=historical_data_2030Q1",
            ),
            page(6, "2020Q1"),
        ],
    }


def predictable_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate a portfolio with learnable patterns and some dirty rows.

    Low credit scores drive defaults, high interest rates drive prepayments and mortgage insurance reduces losses.
    """
    rng, loans, reports = Random(seed), [], []
    for i in range(600):
        loan_num = f"P{i}"
        score = rng.randint(600, 820)
        rate = rng.uniform(3, 8)
        mi_percentage = rng.choice([0.0, 30.0])
        statuses = ["0"]
        termination_fields = {}
        while len(statuses) < 40 and not termination_fields:
            if rng.random() < (830 - score) / 10_000:
                statuses += "123"
                loss = rng.gauss(mi_percentage - 50, 10) * 900
                termination_fields = {
                    "zero_balance_code": "09",
                    "zero_bal_removal_upb": 90_000.0,
                    "actual_loss": loss,
                }
            elif rng.random() < (rate - 3) / 150:
                termination_fields = {"zero_balance_code": "01"}
            statuses.append(statuses[-1])
        *earlier_reports, last_report = monthly_reports(
            loan_num, statuses, current_int_rate=rate
        )
        reports += [*earlier_reports, last_report | termination_fields]
        reported_score = rng.choice([score] * 30 + [9999, -1, None])
        loans.append(
            loan(
                loan_num,
                credit_score=reported_score,
                int_rate=rate,
                mi_percentage=mi_percentage,
            )
        )
    return {
        "raw_origination": _add_dirty_rows(rng, loans[5:]),
        "raw_performance": _add_dirty_rows(rng, reports),
    }


def _random_loan(rng: Random, loan_num: str, loan_nums: list[str]) -> dict:
    choices = {
        "credit_score": [640, 700, 701, 750, 790, 800, 820, 9999, 0, None],
        "first_payment_month": ["201305", "202006", "2014-03", "", "a/b=c", None],
        "upb": [80_000, 100_000, 100_000, 125_000, 240_000, 0, -5, None],
        "int_rate": [3.25, 4.5, 6.0, 0.0, -1.0, 101.0, None],
        "loan_term": [360, 180, 359, -3, 0, 1201, None],
        "ltv": [55.0, 60.0, 80.0, 95.0, 97.0, 999.0, None],
        "cltv": [80.0, 999.0, None],
        "dti": [30.0, 45.0, 999.0, None],
        "mi_percentage": [0.0, 25.0, 999.0],
        "num_units": [1, 2, -2, 99, None],
        "num_borrowers": [1, 2, 3, 99, None],
        "prepay_penalty": ["N", "N", "Y", "y", None],
        "loan_purpose": ["P", "C", "9", " P", None],
        "occupancy_status": ["P", "I", "9", "Z"],
        "channel": ["R", "B", "9", None],
        "property_type": ["SF", "CO", "99", "sf"],
        "property_state": ["CA", "CA", "TX", "ca", "unknown", None],
        "first_time_home_buyer_flag": ["Y", "N", "9"],
        "zip_code": ["94100", "00"],
        "servicer_name": [
            "Oak Bank",
            " oak bank ",
            "Crédit Élan",
            "CRÉDIT ÉLAN",
            " ",
            None,
            *"ABCDEFGHIJ",
        ],
        "prop_val_method": [1, 2, 3, 4, 5, 9, None],
        "mi_canc_indicator": ["Y", "7", "9", None],
        "sup_conf_flag": ["Y", None],
        "pre_ref_loan_num": [
            None,
            None,
            "absent",
            loan_num,
            *rng.choices(loan_nums, k=6),
        ],
    }
    return loan(
        loan_num, **{column: rng.choice(values) for column, values in choices.items()}
    )


def _random_history(rng: Random, loan_num: str) -> list[dict]:
    start_month = 2020 * 12 + rng.randrange(20)
    delinquency = rng.choice([0, 0, 0, 2])
    balance = 100_000.0
    rows = []
    for month in range(
        start_month, min(start_month + rng.randrange(1, 60), 2023 * 12 + 2)
    ):
        delinquency = rng.choice(
            [0] * 12 + [1, 1, 5]
            if delinquency == 0
            else [0, 0, delinquency - 1, delinquency, delinquency + 1, delinquency + 1]
        )
        balance -= rng.choice([0, 500, 750, -250])
        choices = {
            "current_delinquency_status": [str(delinquency)] * 40
            + ["RA", "XX", "", "01", "999", "1000", None],
            "current_actual_upb": [balance] * 15 + [0.0, None],
            "curr_int_upb": [balance] * 9 + [None],
            "current_int_rate": [4.5] * 9 + [0.0, 7.25, None],
            "remaining_months_to_legal_maturity": [24.0, 60.5, 0.5, 1201.0, None],
            "eltv": [60.0, 85.0, 999.0, None],
            "modification_flag": [None] * 20 + ["Y", "P", "y"],
            "payment_deferral": [None] * 9 + ["Y", "P", "N"],
            "borrower_assistance_status_code": [None] * 9 + ["R", "F"],
        }
        values = {column: rng.choice(options) for column, options in choices.items()}
        if rng.random() > 0.07 and month != 2022 * 12 + 4:
            rows.append(report(loan_num, f"{month // 12}{month % 12 + 1:02d}") | values)
    if rows and rng.random() < 0.6:
        rows[-1] |= {
            "zero_balance_code": rng.choice(
                ["01", "01", "02", "03", "09", "15", "96", "1"]
            ),
            "current_actual_upb": 0.0,
            "zero_bal_removal_upb": rng.choice([balance, balance, balance, 0.0, None]),
            "actual_loss": rng.choice(
                [-balance / 4, -balance / 4, -2 * balance, 150.0, None]
            ),
            "net_sale_proceeds": balance * 3 / 4 + 100,
            "total_expenses": -100.0,
            "legal_costs": rng.choice([-100.0, -99.0, None]),
        }
    return rows


def _add_dirty_rows(rng: Random, rows: list[dict]) -> list[dict]:
    """Add duplicates, late-arriving updates and rows with invalid keys, then randomize the row order."""
    invalid_months = (
        {"month_reporting": text}
        for text in (None, "202113", "2021-3", "+20211", "189912", " 202101")
    )
    overrides = (
        [{}] * 8
        + [{"date": date(2024, 10, 1), "current_actual_upb": 5.0}] * 4
        + [{"loan_num": None}, *invalid_months]
    )
    rows = rows + [
        row | rng.choice(overrides) for row in rng.sample(rows, len(rows) // 6)
    ]
    return rng.sample(rows, len(rows))


def _next_release(rng: Random, rows: list[dict], corrections: Mapping) -> list[dict]:
    """Simulate a later release that adds corrected versions of some rows and drops rows only from the 2014 vintage."""
    retained_rows = [row for row in rows if row["year"] != 2014 or rng.random() > 0.15]
    corrected_rows = [
        row | dict(rng.sample(list(corrections.items()), 2))
        for row in rng.sample(rows, 25)
    ]
    return [row | {"date": date(2024, 12, 1)} for row in retained_rows + corrected_rows]


def _random_lines(rng: Random, rows: Mapping[Layout, list[dict]]) -> list[dict]:
    numeric_edge_cases = [
        "abc",
        "1e2",
        " 7 ",
        "+.5",
        "-3.9",
        "5.",
        ".",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        "1e999",
        "3000000000",
    ]
    lines = []
    for layout, layout_rows in rows.items():
        for row in layout_rows:
            fields = to_line(row, layout).split("|")
            for position in rng.sample(range(len(fields)), rng.choice([0, 1, 3])):
                fields[position] = rng.choice(numeric_edge_cases)
            full_line = "|".join(fields)
            line = rng.choice(
                [full_line] * 8
                + [
                    f"  {full_line}\t\r",
                    f"{full_line}|extra",
                    "|".join(fields[:9]),
                    " ",
                    "|",
                ]
            )
            suffix = rng.choice(
                ["2011Q1.txt"] * 6
                + ["2011Q4.txt", "2012Q2.txt", "2011Q5.txt", "2011Q1.txt.bak"]
            )
            lines.append(
                {
                    "line_id": len(lines),
                    "file_name": layout.file_prefix + suffix,
                    "line": line,
                }
            )
    return lines
