"""Build a copy of the test tables with edge-case rows injected. All anomalies are synthetic."""

import math
import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq

from loanlens.sources.schemas import BUREAU

TABLES = (
    "application_train application_test sample_submission bureau bureau_balance "
    "previous_application pos_cash_balance credit_card_balance installments_payments "
    "model_scores bureau_delivery_lines dictionary_lines"
).split()

_EDGE_CASE_VALUES = {
    "double": [None, None, math.nan, math.inf, -math.inf, 0.0, -1.5],
    "int64": [None, 0, -7, 63, 64, 128, 365243],
    "string": [
        None,
        "",
        " ",
        "__MISSING__",
        'a,"b"',
        "Ünï",
        "\U0001f600",
        "～",
        "+3",
        " 4 ",
        "1.5",
    ],
    "bool": [None],
}
_PROTECTED_COLUMNS = {
    "sk_id_curr",
    "sk_id_bureau",
    "sk_id_prev",
    "target",
    "months_balance",
}
_HUGE_ID = 2**40


def _inject_edge_case_values(table: pa.Table, rng: random.Random) -> list[dict]:
    rows = table.to_pylist()
    fields = [field for field in table.schema if field.name not in _PROTECTED_COLUMNS]
    for row in rng.sample(rows, max(len(rows) // 25, 25)):
        for field in rng.sample(fields, 1 + len(fields) // 8):
            row[field.name] = rng.choice(_EDGE_CASE_VALUES[str(field.type)])
    return rows


def _add_duplicates_and_orphans(rows: list[dict], rng: random.Random) -> list[dict]:
    duplicates = [rows[0]] * (len(rows) // 2) + rng.sample(rows, 20)
    id_columns = [name for name in rows[0] if name.startswith("sk_id")]
    orphans = [
        row | {name: row[name] + _HUGE_ID for name in id_columns} for row in rows[:3]
    ]
    return rows + duplicates + orphans


def _build_edge_case_scores() -> list[dict]:
    score_sets = {
        ("a one-row model", "holdout"): [(1, 0.5)],
        ("all tied", "holdout"): [(i % 3 == 0, 0.15) for i in range(100)],
        ("all tied", "development"): [(i % 3 == 0, 0.15) for i in range(30)],
        ("backwards", "holdout"): [(i < 5, i / 20) for i in range(21)],
        ("no bads", "development"): [(0, i / 7) for i in range(8)],
        ("no goods", "Holdout "): [
            (1, 0.0),
            (1, 1.0),
            (2, 0.3),
            (None, 0.4),
            (1, None),
        ],
        ("Ünï/co=de", "test"): [(None, i / 29) for i in range(30)],
    }
    return [
        {
            "sk_id_curr": 100002 + position,
            "model_name": model if model.startswith("Ü") else f"odd: {model}",
            "cohort": cohort,
            "target": None if label is None else int(label),
            "predicted_probability": score,
        }
        for (model, cohort), rows in score_sets.items()
        for position, (label, score) in enumerate(rows)
    ]


def make_report_line(account_id, applicant_id, updated=0, **fields) -> str:
    """Build a bureau delivery CSV line from the given fields, leaving the rest empty."""
    values = {
        "sk_id_bureau": account_id,
        "sk_id_curr": applicant_id,
        "days_credit_update": updated,
    }
    return ",".join(str((values | fields).get(name, "")) for name in BUREAU.names)


def _build_edge_case_deliveries(existing_row: dict) -> list[dict]:
    account_id = existing_row["sk_id_bureau"]
    header = ",".join(BUREAU.names).upper()
    files = {
        "odd.csv": [
            header,
            make_report_line(
                account_id,
                100003,
                credit_type='"a ""quoted"", long' + " type" * 2000 + '"',
            ),
            make_report_line(account_id, 100004, credit_type='""'),
            make_report_line(7, 8, updated=""),
            make_report_line(7, 9, updated=""),
            *[
                make_report_line(1, 2, amt_annuity=value)
                for value in ("1e3", " 1", "1.", ".5", "+1", "٣")
            ],
            make_report_line(1, 2, days_credit="1.0"),
            make_report_line("9" * 19, 2),
            make_report_line("-" + "9" * 18, '"12"', amt_annuity="-0.25"),
            make_report_line("", 2),
            make_report_line("", 2, amt_annuity="x"),
            make_report_line(1, 2) + ",",
            "   ",
            "",
        ],
        "blank header.csv": ["", make_report_line(5, 6)],
        "narrow ü.csv": ['A,"B,C",', "1,2.5,", "x,3,"],
    }
    sent_at = datetime(2024, 3, 31, 23, 59, 59, tzinfo=UTC)
    return [
        {
            "file_name": name,
            "line_number": number,
            "sent_at": sent_at,
            "line_text": text,
        }
        for name, lines in files.items()
        for number, text in enumerate(lines, start=1)
    ]


def write_edge_case_tables(source_dir: str, output_dir) -> None:
    """Copy the tables with edge cases added.

    These cover nulls, non-finite numbers, unusual strings, skewed duplicates, orphan rows and
    degenerate groups.
    """
    rng = random.Random(7)
    tables = {name: pq.read_table(f"{source_dir}/{name}.parquet") for name in TABLES}
    rows = {name: table.to_pylist() for name, table in tables.items()}
    for name in ("application_train", "application_test", *TABLES[3:9]):
        rows[name] = _inject_edge_case_values(tables[name], rng)
    for name, key in (
        ("bureau", "sk_id_bureau"),
        ("previous_application", "sk_id_prev"),
    ):
        rows[name] = list({row[key]: row for row in rows[name]}.values())
    for name in TABLES[3:9]:
        rows[name] = _add_duplicates_and_orphans(rows[name], rng)
    for row in rows["application_train"]:
        row["own_car_age"] = None
    rows["application_test"].append(rows["application_train"][0])
    rows["model_scores"] += _build_edge_case_scores()
    rows["bureau_delivery_lines"] += _build_edge_case_deliveries(rows["bureau"][0])
    edge_case_lines = [
        b"",
        b"1,2,3",
        b"x,a,b,c,d",
        b'007,,"\x93a, b\x94 \x80",\x96 ,""',
    ]
    rows["dictionary_lines"] += [
        {"line_number": 1000 + i, "line_bytes": line}
        for i, line in enumerate(edge_case_lines)
    ]
    for name, table in tables.items():
        rng.shuffle(rows[name])
        pq.write_table(
            pa.Table.from_pylist(rows[name], table.schema),
            f"{output_dir}/{name}.parquet",
        )
