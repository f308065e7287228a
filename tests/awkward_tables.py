"""Small input tables that cover edge cases. All values and malformed files are synthetic."""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import day, random_walk
from tickvane.functions.indicators import FEATURES
from tickvane.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

EDGE_CASE_SERIES_IDS = ("", " busy", "Busy ", 'a,"b"\\', "two\r\nlines", "#é", "null")


def _with_zeros(closes: list[float], *indices: int) -> list[float]:
    for index in indices:
        closes[index] = 0.0
    return closes


def _generate_series() -> dict[str, list[tuple[datetime, float]]]:
    closes = {
        "busy": _with_zeros(random_walk(600, 1), 100, 101, 590),
        "flat": [7.5] * 125,
        "steps": [float(10 + i // 9) for i in range(130)],
        "jumps": random_walk(100, 2) + [close * 50 for close in random_walk(30, 3)],
        "negative": [close - 100 for close in random_walk(60, 4)],
        "zero_late": _with_zeros(random_walk(34, 5), -3),
        "zero_tail": _with_zeros(random_walk(50, 6), *range(27, 50, 5)),
        "zero_run": _with_zeros(random_walk(36, 7), *range(22, 36)),
        "zero_early": _with_zeros(random_walk(24, 8), 15, 21),
        **{
            f"rows_{length}": random_walk(length, length)
            for length in (1, 19, 20, 21, 100, 101, 120, 121)
        },
        **{
            name: random_walk(26, 50 + seed)
            for seed, name in enumerate(EDGE_CASE_SERIES_IDS)
        },
    }
    return {
        name: [
            (day(150 + 210 * i / len(values)), close) for i, close in enumerate(values)
        ]
        for name, values in closes.items()
    }


def _generate_quotes(rng: random.Random) -> list[tuple]:
    """Generate (series, ts, close, received_at) quotes in arrival order, including late, revised and invalid ones."""
    quotes = []
    for name, points in _generate_series().items():
        for ts, close in points:
            is_late = name in ("busy", "jumps", "zero_tail") and rng.random() < 0.05
            quotes.append(
                (
                    name,
                    ts,
                    close,
                    ts + timedelta(days=rng.uniform(5, 200) if is_late else 0),
                )
            )
            if name == "busy" and rng.random() < 0.1:
                revised_close = rng.choice(
                    [close * 1.01, close, 0.0, math.nan, math.inf, None]
                )
                quotes.append(
                    (name, ts, revised_close, ts + timedelta(days=rng.uniform(1, 200)))
                )
    hot_key_ts = _generate_series()["busy"][300][0]
    quotes += [("busy", hot_key_ts, 90 + i / 100, day(260)) for i in range(80)]
    quotes += [
        (None, day(200), 1.0, day(200)),
        ("busy", None, 1.0, day(201)),
        ("unusable", day(9), -math.inf, day(9)),
    ]
    return sorted(quotes, key=lambda quote: quote[3])


def _generate_edit_requests(rng: random.Random) -> list[tuple]:
    """Generate edits at, between, before and after the timestamps of series with edge cases at their boundaries."""
    quotes = []
    for name, points in _generate_series().items():
        if name.startswith("zero") or name in (
            "rows_1",
            "rows_19",
            "rows_20",
            "rows_21",
            "busy",
        ):
            sampled = points if len(points) < 60 else points[:2] + points[-60::4]
            for ts in [
                day(1),
                day(400),
                *(ts + timedelta(hours=hours) for ts, _ in sampled for hours in (0, 1)),
            ]:
                quotes += [(name, ts, 0.0), (name, ts, rng.uniform(80, 120))]
    quotes += [("busy", day(400), 90.0 + i % 7) for i in range(60)]
    quotes += [("unknown", day(5), 3.0), (None, day(5), 3.0), ("busy", None, 3.0)]
    quotes += [
        ("flat", day(400), close) for close in (7.5, -1.0, math.nan, math.inf, None)
    ]
    return [
        (*quote, day(401), rng.choice([None, math.nan, 0.1, 0.5, 0.9]))
        for quote in quotes
    ]


def _generate_scores(rng: random.Random) -> list[tuple]:
    edge_values = [0.0, -0.0, 1.0, 0.5, 0.35, math.nan, -1.0, 1.5, None]
    scores = []
    for name, ts, close, _ in _generate_quotes(rng):
        if name is not None and name not in ("steps", "rows_100", "rows_120"):
            scores.append((1, name, ts, close, rng.randrange(21) / 20))
            if rng.random() < 0.6:
                scores.append(
                    (
                        2,
                        name,
                        ts,
                        close,
                        rng.choice(edge_values) if rng.random() < 0.2 else rng.random(),
                    )
                )
        if name == "flat":
            scores.append((99, name, ts, close, 0.25))
    return scores


def _generate_log_records(rng: random.Random) -> list[tuple]:
    records = []
    for name, ts, close, received_at in _generate_quotes(rng)[::2]:
        p_up = rng.choice([rng.random()] * 8 + [math.nan, 1.5, None])
        input_ts = ts and ts + timedelta(hours=rng.choice([0, 0, 3, -4000, 4000]))
        logged_at = rng.choice([received_at] * 9 + [None])
        records.append(
            (
                name,
                logged_at,
                input_ts,
                close,
                rng.choice([0, 1, 0, 1, 2, None]),
                p_up,
                p_up and 1 - p_up,
                None,
            )
        )
    return records + [(None, day(3), day(3), 1.0, 1, 0.6, 0.4, math.nan)] * 110


def _generate_price_lines(count: int, seed: int) -> str:
    return "".join(
        f'{day(i):%d.%m.%Y},"{close:.2f}"\n'
        for i, close in enumerate(random_walk(count, seed))
    )


_MALFORMED_LINES = "\r\n".join(
    [
        '8/7/2025,"R$ 7,25"',
        '" 09-07-2025 ","1.234,56",surplus',
        '2025-07-10,87.204,"a ""note"", with a comma' + ", and more" * 5000 + '"',
        "",
        "8.7.2025,.5",
        "11.7.2025,-5.",
        "12.7.2025,0.125",
        '13.7.2025,"8,1,5"',
        "14.7.2025,1-2",
        "15.7.2025",
        '16.7.2025,"3',
        "31.02.2025,1",
        "17.7/2025,1",
        "2025-7-18,1",
        "19.7.25,1",
        "1.1.0000,1",
        "10.10.1582,1",
        "  ",
        "Data,Último",
    ]
)

_PRICE_FILES = [
    ("A", "Data,Último\n" + _generate_price_lines(70, 1)),
    ("A", '\ufeff"""Data""","Último","Último"\n' + _generate_price_lines(5, 2)),
    (" A", "\n\nData,Último,Nota\r\n" + _MALFORMED_LINES),
    ("B", 'Volume,Último,Data\n"1,5M","10,5",1.1.2024\n,11,2.1.2024'),
    ("C", None),
    ("C", ""),
    ("C", "\ufeff\r\n\n"),
    ("C", "Data,Último"),
    ("C", "Dia,Último\n1.1.2024,1"),
    ("C", "Data,Valor\n1.1.2024,1"),
    ("C", '" DATA ",ÚLTIMO\n' + _generate_price_lines(21, 3)),
    ("C", "data, close \n" + _generate_price_lines(20, 4)),
    ("C", "Data,fechamento,ultimo\n" + _generate_price_lines(30, 5)),
]

_LOG_FILES = [
    "timestamp,data_input,ultimo_input,pred_class,proba_up,proba_down\n"
    + "2024-03-10T02:30:00.123456,2024-03-09,10.5,1,0.30000000000000004,7e-1\n" * 2,
    "\r\nthreshold,other,pred_class,timestamp,data_input,proba_up\r\n0.35,x,0,2024-01-02T03:04:05,NaT,nan\r\n"
    + "\r\n0.5\r\n,,,,,\r\n1e999,,up,2024-01-02 03:04:05,2024-02-30,1d\r\n",
    "timestamp,data_input",
    "",
    None,
]


def _generate_metrics_documents() -> list[str | None]:
    report = {
        "accuracy": 0.5,
        "macro avg": {"f1-score": 0.25},
        "weighted avg": {"f1-score": 1 / 3},
    }
    document = {
        "periodo_teste_dias": 30,
        "accuracy": 0.5,
        "precision": 1,
        "recall": 1e-7,
        "f1": 0.1 + 0.2,
    }
    document |= {"confusion_matrix": [[1, 2], [3, 4]], "classification_report": report}
    mistyped = {
        "accuracy": "0.5",
        "precision": True,
        "recall": None,
        "f1": [1],
        "periodo_teste_dias": "30",
    }
    valid = json.dumps(document)
    return [
        json.dumps(document, indent=2),
        json.dumps(
            document | mistyped | {"confusion_matrix": [[1, "2"]], "extra": {"f1": 9}}
        ),
        json.dumps(
            {
                "Accuracy": 0.5,
                "confusion_matrix": 3,
                "classification_report": {"macro avg": 1},
            }
        ),
        *(
            valid[:-1],
            valid + "}",
            valid + valid,
            f"[{valid}]",
            "{'f1': 1}",
            "{}",
            "null",
            "7",
            " \n\t",
            "",
            None,
        ),
    ]


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write all input tables in random row order, duplicating every tenth row in tables that allow duplicate ids."""
    rng = random.Random(seed)

    def add_ids(rows: list[tuple], with_duplicates: bool = False) -> list[tuple]:
        rows_with_ids = [(3 * i - 20, *row) for i, row in enumerate(rows)]
        return rows_with_ids + rows_with_ids[::10] if with_duplicates else rows_with_ids

    documents = [
        (1, f"series {i}", text) for i, text in enumerate(_generate_metrics_documents())
    ]
    feature_lists = [
        list(FEATURES),
        ["rsi_14", "RSI_14", None, "close", "close ", "close"],
        None,
        [],
    ]
    uploads = [
        (None if name == "C" else name, day(1), "upload.csv", text)
        for name, text in _PRICE_FILES
    ]
    tables = {
        "quotes": add_ids(_generate_quotes(rng), with_duplicates=True),
        "manual_quotes": add_ids(_generate_edit_requests(rng), with_duplicates=True),
        "model_scores": add_ids(_generate_scores(rng), with_duplicates=True),
        "prediction_log": add_ids(_generate_log_records(rng), with_duplicates=True),
        "upload_files": add_ids(uploads + uploads[:1], with_duplicates=True),
        "history_files": add_ids(
            [(name, "history.csv", text) for name, text in _PRICE_FILES]
        ),
        "log_files": add_ids(
            [(name, text) for name in EDGE_CASE_SERIES_IDS for text in _LOG_FILES]
        ),
        "metrics_files": add_ids(
            [*documents, (1, "busy", "{"), (1, "busy", documents[0][2])]
        ),
        "model_runs": [
            (run_id, day(run_id // 2), names)
            for run_id, names in enumerate(feature_lists, start=1)
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        fields = [field.split() for field in SCHEMAS[name].split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
