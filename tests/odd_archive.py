"""Generate a small archive of edge cases. All data, including the corrupt text, is synthetic.

Values are sampled from short lists so that ties, duplicates, nulls and boundary times are common.
"""

import json
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from rowtide.functions.clock import DAY_MS, MINUTE_MS, epoch_ms
from rowtide.schemas import ENVELOPE, ROW, TOPIC_RECORD
from tests.support import to_iso_timestamp, to_utc_datetime

_CUTOFFS = ("2024-03-01", "2024-03-15 12:00", "2024-04-01", "2024-04-24", "2024-05-20")
# 2024-03-10 02:30 does not exist in the test session's time zone (DST gap).
_BASE_TIMESTAMPS_MS = [
    epoch_ms(text) for text in (*_CUTOFFS, "2024-03-10 02:30", "2024-05-03")
]
_OFFSETS_MS = (-1, 0, 0, 0, 1, 30 * MINUTE_MS, 30 * MINUTE_MS + 2, DAY_MS, DAY_MS + 1)
_DELAYS_MS = (-5, 0, 0, 40, 3000, 2 * DAY_MS, 25 * DAY_MS)

_IDS = (*range(2, 70), 100, 2**40, 2**53, 2**53 + 1, -3)
_VALUES = {
    "transactionno": (9, 10, 10, 11, 12, 13, 14, 15),
    "date": (
        "3/1/2024",
        "03/04/2024",
        "3/8/2024",
        "12/31/2023",
        "2/30/2024",
        "2024-03-01",
        "",
    ),
    "productno": (9, 10, 10, 11, 12, 13, 14),
    "productname": (
        "Mug",
        "mug",
        " Mug",
        "",
        "  ",
        'Lamp 12" \\ 灯 🎁',
        "two\nlines",
        "￮",
    ),
    "price": (0.0, 0.1, 0.2, 2.55, 2.55, 1999.99),
    "quantity": (-3, -1, 0, 1, 1, 2, 3, 12, 3_000_000_000),
    "customerno": (9, 10, 10, 11, 12, 13, 14, None),
    "country": (
        "Atlantis",
        "Atlantis",
        "ATLANTIS",
        "",
        " ",
        "007",
        "a/b=c%2F'",
        "Новь",
        "x" * 300,
    ),
}
_MISTYPED_VALUES = (
    "12",
    "-7",
    "4.95",
    "48213K",
    "4,95",
    "",
    " 3",
    "NaN",
    1.5,
    True,
    [1],
    {"n": 1},
)
_FOLDERS = ("day=1", "_retry", ".a[1]%5F")
_FILE_PREFIXES = ("é", "_", ".", "T10:00:")
_MALFORMED_RECORDS = (
    "42",
    "timed out",
    "null",
    '{"op":"c","after":{"id":',
    "{'op':'c'}",
    "{} {}",
    "{}x",
)


def _random_order_line(rng: Random, line_id: int) -> dict:
    values = {
        name: None if rng.random() < 0.02 else rng.choice(choices)
        for name, choices in _VALUES.items()
    }
    return {"id": line_id, **values}


def _random_change(rng: Random) -> dict:
    line_id = 1 if rng.random() < 0.33 else rng.choice((*_IDS, None))
    op = rng.choice((*"rrcccccuuuuuuudddd", None, "U"))
    commit_ms = rng.choice(_BASE_TIMESTAMPS_MS) + rng.choice(_OFFSETS_MS)
    source = {
        "ts_ms": commit_ms if rng.random() < 0.97 else None,
        "lsn": rng.choice((None, 5, 6, 7)),
        "txId": rng.choice((None, *range(40))),
        "schema": "public",
        "table": "order_lines",
        "snapshot": "false",
    }
    return {
        "op": op,
        "ts_ms": rng.choice((commit_ms + 7, commit_ms + 90, None)),
        "before": rng.choice((None, {"id": line_id}, _random_order_line(rng, line_id))),
        "after": (
            _random_order_line(rng, line_id)
            if rng.random() < (0.1 if op == "d" else 0.97)
            else None
        ),
        "source": source if rng.random() < 0.98 else None,
    }


def _make_key_changes(rng: Random) -> list[dict]:
    """Build primary key changes that form a long chain, a cycle and a fork."""
    chain = rng.sample(range(1000, 1020), 20)
    key_changes = [
        *zip(chain, chain[1:]),
        (2000, 2001),
        (2001, 2000),
        (3002, 3000),
        (3002, 3001),
    ]
    records = []
    for step, (old_id, new_id) in enumerate(key_changes):
        source = {
            "ts_ms": _BASE_TIMESTAMPS_MS[0] + step,
            "lsn": 100 + step,
            "txId": 100 + step,
        }
        records.append({"op": "d", "before": {"id": old_id}, "source": source})
        records.append(
            {"op": "c", "after": _random_order_line(rng, new_id), "source": source}
        )
    return records


def _simulate_deliveries(rng: Random, changes: list[dict]) -> list[dict]:
    """Simulate at-least-once delivery, including redeliveries and exact duplicates."""
    records = []
    for record in changes + rng.choices(changes, k=len(changes) // 5):
        arrival_ms = (
            (record["source"] or {}).get("ts_ms") or _BASE_TIMESTAMPS_MS[0]
        ) + rng.choice(_DELAYS_MS)
        timestamps = {
            "EventEnqueuedUtcTime": to_iso_timestamp(arrival_ms),
            "EventProcessedUtcTime": to_iso_timestamp(arrival_ms + 900),
        }
        if rng.random() < 0.03:
            timestamps[rng.choice(list(timestamps))] = "not a time"
        records.append({**record, **timestamps, "PartitionId": rng.randrange(3)})
    records += rng.choices(records, k=len(records) // 10)
    rng.shuffle(records)
    return records


def _as_json(rng: Random, record: dict, indent: int | None = None) -> str:
    if record.get("after"):
        after = dict(record["after"])
        if rng.random() < 0.25:
            after[rng.choice(ROW.names)] = rng.choice(_MISTYPED_VALUES)
        if rng.random() < 0.3:
            after |= {"discount": rng.choice((0, 5, 0.25, None)), "channel": "web"}
        record = {**record, "after": after}
    if rng.random() < 0.05:
        record = {**record, rng.choice(("op", "before", "source", "ts_ms", "extra")): 7}
    return json.dumps(record, indent=indent, ensure_ascii=rng.random() < 0.5)


def _make_landing_files(rng: Random) -> list[dict]:
    contents = [
        "",
        " \r\n",
        "[]",
        "[{}] and more",
        '[1, null, "{}", " {}", [{}], {}]',
        "[0, {}]",
    ]
    for index in range(14):
        records = _simulate_deliveries(rng, [_random_change(rng) for _ in range(15)])
        if index % 2:
            serialized = [
                _as_json(rng, record, rng.choice((None, 2))) for record in records
            ]
            contents.append("\n [" + ",\n".join(serialized) + "\n]")
        else:
            serialized = [_as_json(rng, record) for record in records] + [
                "",
                " ",
                *_MALFORMED_RECORDS,
            ]
            rng.shuffle(serialized)
            contents.append(rng.choice(("\n", "\r\n")).join([*serialized, "[{}]"]))
    contents += [contents[-1], contents[-1][:-40], ""]
    return [
        {
            "path": f"{_FOLDERS[index % 3]}/a+b 100%/{_FILE_PREFIXES[index % 4]}{index}.json",
            "modified_at": to_utc_datetime(
                _BASE_TIMESTAMPS_MS[0] + index * 9 * DAY_MS
            ).replace(microsecond=123456),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]


def _random_message(rng: Random) -> tuple[str, str | None, str | None]:
    record = _random_change(rng)
    key = rng.choice((json.dumps({"id": rng.choice(_IDS[:25])}), '{"id":1}', None))
    table = rng.choice(
        ("order_lines",) * 6 + ("stock_levels",) * 2 + ("capture_signals", "log")
    )
    if table == "stock_levels":
        fields = ("warehouse", "productno", "on_hand")
        stock_row = {name: rng.choice((1, 2, 3, None)) for name in fields}
        record |= {image: record[image] and stock_row for image in ("before", "after")}
    if record["source"]:
        record["source"]["table"] = table
    value = _as_json(rng, record, rng.choice((None, None, 1)))
    if rng.random() < 0.15:
        value = rng.choice(
            (None, None, "", "[1, 2]", " { } ", '{"ts_ms":1}', *_MALFORMED_RECORDS)
        )
    return f"shopdb.public.{table}", key, value


def _make_topic_records(rng: Random) -> list[dict]:
    messages = [_random_message(rng) for _ in range(400)]
    heartbeat_ms = _BASE_TIMESTAMPS_MS[0] - 60_000
    for _ in range(40):
        heartbeat_ms += rng.choice((0, 5000, 5000, 10_000, 10_001, DAY_MS))
        value = json.dumps(
            {"ts_ms": rng.choice((heartbeat_ms,) * 8 + (None, heartbeat_ms + 0.5))}
        )
        messages.append(("heartbeat.shopdb", None, value))
    offsets: dict[tuple[str, int], int] = {}
    records = []
    for topic, key, value in messages:
        topic_partition = topic, rng.randrange(2)
        offsets[topic_partition] = offsets.get(topic_partition, 0) + rng.choice(
            (1,) * 12 + (2, 200_000)
        )
        enqueued_at = to_utc_datetime(rng.choice(_BASE_TIMESTAMPS_MS)).replace(
            microsecond=rng.choice((0, 120_000, 7))
        )
        records.append(
            (*topic_partition, offsets[topic_partition], enqueued_at, key, value)
        )
    records += rng.choices(records, k=60)
    rng.shuffle(records)
    return [dict(zip(TOPIC_RECORD.names, record)) for record in records]


def make_change_records(seed: int = 1, count: int = 400) -> list[dict]:
    """Generate the change records for the Parquet landing zone."""
    rng = Random(seed)
    return _simulate_deliveries(
        rng, [_random_change(rng) for _ in range(count)] + _make_key_changes(rng)
    )


def _make_changes_with_truncates(rng: Random) -> list[dict]:
    """Generate changes, truncates that tie with some, and later truncates that must not apply."""
    source = {
        "schema": "public",
        "table": "order_lines",
        "lsn": 6,
        "ts_ms": _BASE_TIMESTAMPS_MS[4] + DAY_MS,
    }
    variants = [
        ("t", {"ts_ms": _BASE_TIMESTAMPS_MS[3]}),
        ("t", {"ts_ms": _BASE_TIMESTAMPS_MS[1], "lsn": None}),
        ("T", {}),
    ]
    variants += [
        ("t", {"schema": "archive"}),
        ("t", {"table": "other"}),
        ("t", {"ts_ms": None}),
    ]
    truncates = [{"op": op, "source": source | overrides} for op, overrides in variants]
    return _simulate_deliveries(
        rng, [_random_change(rng) for _ in range(400)] + 2 * truncates
    )


def write(output_dir: Path, empty: bool = False) -> str:
    """Write the archive's tables as Parquet files, with schemas only if ``empty`` is true."""
    rng = Random(2)
    prior_snapshot = [
        _random_order_line(rng, line_id) for line_id in range(1, 260) if line_id % 7
    ]
    current_snapshot = [
        rng.choice((row, row, _random_order_line(rng, row["id"])))
        for row in prior_snapshot[10:]
    ]
    current_snapshot += [
        _random_order_line(rng, line_id) for line_id in range(7, 260, 7)
    ]
    file_schema = pa.schema(
        {"path": "string", "modified_at": "timestamp[us]", "content": "string"}
    )
    tables = {
        "change_envelopes": (make_change_records(), to_arrow_schema(ENVELOPE)),
        "landing_files": (_make_landing_files(rng), file_schema),
        "topic_records": (_make_topic_records(rng), to_arrow_schema(TOPIC_RECORD)),
        "truncate_envelopes": (
            _make_changes_with_truncates(rng),
            to_arrow_schema(ENVELOPE),
        ),
        "source_dump": (current_snapshot, to_arrow_schema(ROW)),
        "source_dump_prior": (prior_snapshot, to_arrow_schema(ROW)),
    }
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist([] if empty else rows, schema)
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
