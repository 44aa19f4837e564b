"""Generate small tables of edge-case rows. All values, including the malformed text, are synthetic.

Values are sampled from short lists, so nulls, ties, duplicates and boundary values are common. The data is
also skewed: one customer, terminal, run and experiment each account for over a third of their table.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from txrisk.runs import RUN_METRICS
from txrisk.schema import INPUT_TYPES
from txrisk.sources.tables import COLUMN_TYPES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
_LEGACY_TYPES = {
    name: dtype
    for name, dtype in COLUMN_TYPES["tx_features"].items()
    if not name.endswith("_5m")
}
TABLE_TYPES = {
    **COLUMN_TYPES,
    "tx_features_dev": COLUMN_TYPES["tx_features"],
    "tx_features_legacy": _LEGACY_TYPES | {"tx_datetime": "string"},
}

LATEST_TIMESTAMP = datetime(2024, 11, 30, 12)

# Time slice boundaries, midnights, the reference epoch, and New York's DST gap and overlap.
_ANCHOR_TIMESTAMPS = [
    LATEST_TIMESTAMP - timedelta(days=days_ago)
    for days_ago in (0, 1, 2, 6, 7, 8, 9, 13, 14, 15, 16, 21, 22, 30)
] + [
    datetime(2024, 11, 20),
    datetime(2024, 11, 25),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
]
_LOOKBACK_OFFSETS = [
    timedelta(seconds=seconds) for seconds in (0, 0, 60, 300, 600, 3600, 7200, 86400)
]

POLICIES = [
    '{"threshold": 0.45000000000000007, "comparison": ">=", "max_validation_fpr": 0.05}',
    '\n{\n  "note": {"threshold": 0.9},\n  "threshold": 1.5e-1\n}\n',
    '{"threshold": 1, "comparison": 7, "max_validation_fpr": "0.05"}',
    '{"threshold": 0, "comparison": null}',
    '{"threshold": "0.5"}',
    '{"threshold": true}',
    '{"threshold": null}',
    '{"threshold": [0.5]}',
    '{"Threshold": 0.5}',
    '{"policy": {"threshold": 0.5}}',
    '{"threshold": 0.5, "comparison": ">',
    '{"threshold": 0.5} trailing',
    '{"threshold": 0.5}{"threshold": 0.6}',
    '{"threshold": 0.5}, {"threshold": 0.6}',
    '{"threshold": 0.5}], "more": [1',
    '{"threshold": 0.5}], "complete": true}',
    '[{"threshold": 0.5}]',
    "{'threshold': 0.5}",
    "{}",
    "0.5",
    "null",
    "",
    None,
]
_ERRORS = [
    "worker lost\n  at step_1, line 7\n  at step_2, line 14",
    "worker lost\r\n\tat step_3, line 21\r\n",
    'Traceback (most recent call last):\n  File "job.py", line 1\n    run()\nValueError: no rows\n',
    "disque plein\n\n  at écriture\ncaused by:  quota",
    "  at step_1, line 7",
    "",
    None,
]
_NUMBERS = ["0.5", "0.5", "0.25", " 7e-1 ", "+.75", "1.", "-3"]
_ENTRY_VALUES = [
    *_NUMBERS,
    "1e999",
    "NaN",
    "inf",
    "1d",
    "0x10",
    "1_0",
    "0.5\n",
    "",
    None,
]
_MALFORMED_TIMESTAMPS = [
    "2024-09-31 10:00:00",
    "2024-09-02 24:00:00",
    "2024-09-02 10:00:60",
    "2024-9-2 10:00:00",
    "2024-09-02  10:00:00",
    "2024-09-02 10:00:00.5",
    "2024-09-02 10:00:00Z",
    "2024-09-02 10:00:00\n",
    "2024-09-02",
    "n/a",
    "",
    None,
]


def write_table(
    output_dir: Path, table: str, rows: list[dict], file_name: str | None = None
) -> None:
    """Write rows to Parquet using the table's declared schema, filling missing columns with null."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in TABLE_TYPES[table].items()]
    )
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema),
        output_dir / (file_name or f"{table}.parquet"),
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    runs = [_run_row(rng, i) for i in range(80)]
    versions = {
        (rng.choice(["a_model", "a_model", "b_model", "A_model"]), rng.randint(1, 40))
        for _ in range(50)
    }
    return {
        "tx_features": _add_duplicates(
            rng, [_feature_row(rng, rng.randint(1, 700)) for _ in range(700)]
        ),
        "tx_features_dev": [_feature_row(rng, i) for i in range(20)],
        "tx_features_legacy": _add_duplicates(
            rng, [_legacy_row(rng, rng.randint(1, 150)) for _ in range(300)]
        ),
        "card_transactions": _add_duplicates(
            rng,
            [
                _transaction_row(rng, i) | {"received_at": _random_timestamp(rng)}
                for i in range(500, 1100)
            ],
        ),
        "score_log": _add_duplicates(
            rng, [_serving_log_row(rng, i) for i in range(2000)]
        ),
        "fraud_reports": _add_duplicates(rng, [_report(rng, i) for i in range(300)]),
        "training_runs": runs,
        "run_entries": [_entry_row(rng, i) for i in range(2500)],
        "model_registry": [
            {
                "model_name": name,
                "model_version": version,
                "run_id": run_id,
                "created_at": _random_timestamp(rng),
            }
            for (name, version), run_id in zip(
                sorted(versions),
                [None, "unknown", "run-0", *[run["run_id"] for run in runs]],
                strict=False,
            )
        ],
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    with_duplicates = [*rows, *rng.choices(rows, k=len(rows) // 5), *[rows[0]] * 40]
    rng.shuffle(with_duplicates)
    return with_duplicates


def _maybe_edge_case(
    rng: Random, default: object, *edge_cases: object, chance: float = 0.06
) -> object:
    return rng.choice(edge_cases) if rng.random() < chance else default


def _random_timestamp(rng: Random) -> datetime:
    jitter = timedelta(microseconds=rng.choice([0, 0, 1]))
    return rng.choice(_ANCHOR_TIMESTAMPS) - rng.choice(_LOOKBACK_OFFSETS) - jitter


def _transaction_row(rng: Random, tx_id: int) -> dict:
    amount = rng.choice(
        [0.0, 0.1, 10.0, 100.0, -1.0, -7.35, 1e9 + 0.01, round(rng.uniform(0, 300), 2)]
    )
    return {
        "tx_id": tx_id,
        "customer_id": _maybe_edge_case(
            rng, rng.choice([1, rng.randint(-2, 25)]), None
        ),
        "terminal_id": _maybe_edge_case(
            rng, rng.choice([1, rng.randint(1, 400)]), None
        ),
        "tx_datetime": _maybe_edge_case(rng, _random_timestamp(rng), None),
        "tx_fraud": _maybe_edge_case(rng, int(rng.random() < 0.15), None, 2, -1),
        "tx_amount": _maybe_edge_case(rng, amount, None, math.nan, math.inf, -math.inf),
    }


def _feature_row(rng: Random, tx_id: int) -> dict:
    row = _transaction_row(rng, tx_id)
    for name, dtype in INPUT_TYPES.items():
        if dtype == "double":
            row.setdefault(
                name,
                _maybe_edge_case(
                    rng,
                    rng.choice([0.0, 1.0, rng.uniform(-1, 2)]),
                    None,
                    math.nan,
                    -1.0,
                    chance=0.02,
                ),
            )
        else:
            row[name] = _maybe_edge_case(rng, rng.randint(0, 3), None, -1, chance=0.02)
    row["customer_terminal_diversity_1h"] = 0.1
    if row["tx_amount"] in (math.inf, -math.inf):
        # Invalidate the row, since an infinite amount would make statistics over valid rows undefined.
        row["hour_sin"] = None
    return row


def _legacy_row(rng: Random, tx_id: int) -> dict:
    timestamp_str = rng.choice(
        ["{:%Y-%m-%d %H:%M:%S}", "{:%Y-%m-%dT%H:%M:%S}", "  {:%Y-%m-%d %H:%M:%S} "]
    ).format(_random_timestamp(rng))
    return _feature_row(rng, tx_id) | {
        "tx_datetime": _maybe_edge_case(
            rng, timestamp_str, *_MALFORMED_TIMESTAMPS, chance=0.25
        )
    }


def _serving_log_row(rng: Random, score_id: int) -> dict:
    row = _transaction_row(rng, rng.randint(1, 400))
    base_score = (
        rng.betavariate(4, 2) if row["tx_fraud"] == 1 else rng.betavariate(1, 5)
    )
    score = _maybe_edge_case(
        rng,
        rng.choice([base_score, round(base_score, 1)]),
        0.0,
        1.0,
        0.15,
        0.45000000000000007,
    )
    invalid_probabilities = (
        None,
        [],
        [0.5],
        [0.5, None],
        [math.nan, math.nan],
        [0.0, 1.5],
        [1.0, -0.1],
        [0.1, 0.2, 0.7],
    )
    return row | {
        "score_id": score_id,
        "run_id": _maybe_edge_case(
            rng,
            f"run-{rng.choice([0, 0, 1, rng.randint(0, 6), rng.randint(0, 30)])}",
            "unknown",
        ),
        "probability": _maybe_edge_case(
            rng, [1 - score, score], *invalid_probabilities
        ),
        "scored_at": _random_timestamp(rng),
    }


def _report(rng: Random, report_id: int) -> dict:
    return {
        "report_id": report_id,
        "tx_id": rng.choice([7, rng.randint(1, 60), rng.randint(1, 1200)]),
        "reported_at": _random_timestamp(rng) + timedelta(days=rng.choice([0, 7])),
        "is_fraud": rng.choice([1, 1, 1, 0, 0, None, 2]),
        "channel": rng.choice(
            ["call", " CALL  ", "Réseau", "RÉSEAU", "\tcall", "unknown", " ", "", None]
        ),
    }


def _run_row(rng: Random, run_index: int) -> dict:
    return {
        "run_id": f"run-{run_index}",
        "experiment": rng.choice(["a", "a", "a", "b", "A", "é"]),
        "run_name": rng.choice(["nightly", " ", "", None]),
        "status": rng.choice(["FINISHED"] * 6 + ["FAILED", "RUNNING", "finished"]),
        "started_at": rng.choice(
            [LATEST_TIMESTAMP, _random_timestamp(rng), _random_timestamp(rng)]
        ),
        "ended_at": _maybe_edge_case(rng, _random_timestamp(rng), None),
        "auto_register": rng.random() < 0.8,
        "model_path": _maybe_edge_case(rng, f"models/{run_index}", None),
        "policy_json": POLICIES[run_index % len(POLICIES)],
        "error_text": _ERRORS[run_index % len(_ERRORS)],
    }


def _entry_row(rng: Random, entry_id: int) -> dict:
    return {
        "entry_id": entry_id,
        "run_id": f"run-{rng.choice([5, rng.randint(5, 90), rng.randint(5, 90)])}",
        "entry_kind": rng.choice(
            ["metric", "metric", "metric", "param", "param", "tag", "Metric"]
        ),
        "entry_name": rng.choice(
            [
                *RUN_METRICS,
                "test_pr_auc",
                "threshold",
                "model_type",
                "input_path",
                "Threshold",
            ]
        ),
        "entry_value": rng.choice(
            [rng.choice(_ENTRY_VALUES), str(round(rng.random(), 1))]
        ),
        "logged_at": rng.choice([LATEST_TIMESTAMP, _random_timestamp(rng)]),
    }
