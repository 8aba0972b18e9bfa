"""Small raw datasets covering edge cases: nulls, duplicates, ties, hot keys and malformed text.

All names, numbers, addresses and payloads are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerlake.sources.datasets import DATASET_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}

ARRIVAL_TIMES = [
    datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    for text in (
        "2025-02-01 02:00:00",
        "2025-07-01 00:00:00",
        "2025-12-31 23:59:59.999999",
        "2026-01-01 00:00:00",
        "2026-03-31 23:59:59.999999",
        "2026-04-01 00:00:00",
        "2026-04-30 00:00:00",
        "2026-05-01 02:00:00.000001",
    )
]

TEXTS = [
    None,
    "",
    "   ",
    " pine belt ",
    "Pine Belt",
    "\tpine",
    "décor\xa0",
    "a/b",
    "商店 🙂",
    "*",
]
FREE_TEXTS = [
    *TEXTS,
    '"',
    'say "hi", \\',
    "\\N",
    "null",
    "two\nlines",
    "cr\r\nlf",
    "#",
    "x" * 9000,
]
STATES = [None, "", "QA", " qa ", "QB", "QC", "*"]
AMOUNTS = [None, 0.0, 0.01, -0.01, 0.02, 0.1, 0.2, 19.99, -250.5, 100.0, 99999999.99]
DATES = [None, date(1948, 2, 29), date(2000, 5, 1), date(2026, 5, 1), date(2027, 1, 1)]
TIMESTAMP_STRINGS = [
    *(None, "", "soon", "31/01/2026", "2026-02-30", "2026-1-5", "2026-01-05T24:00:00"),
    *("2026-01-05T10:00", "2026-01-05Z", "2026-01-05T10:00:00.1234567", "\t2026-01-05"),
    *(
        "2026-01-05T10:00:00\n",
        "2026-01-05T10:00:60",
        "1969-12-31T23:59:59.5",
        "2025-06-01",
    ),
    *("2025-11-01 23:59:59", "2025-11-02T00:00:00Z", " 2026-01-30T23:59:59.999999  "),
    *("2026-01-31T00:30:00+01:00", "2026-01-31T23:30:00-00:45", "2026-06-09T06:24:24"),
]
EMAILS = [
    *(None, "", "nobody", "a@", "@x.example"),
    *(" Ann@X.example ", "ann@x.example", "a@b@c", "🙂é@x"),
]
SSNS = [
    *(None, "", "  ", "\t"),
    *("900-00-0001", "900000001", " 900-00-0002 ", "900-00-003", "XXX-XX-0004"),
]
ADDRESSES = [
    None,
    "12 Elm Row",
    "12\t Elm",
    "12Elm",
    " 12 Elm",
    "12",
    "12 34 Elm",
    "Elm\n5 Row",
]

_HEADER = "transaction_id,account_id,transaction_date,amount,merchant,description"
CSV_UPLOADS = [
    None,
    "",
    "\n\r\n",
    _HEADER,
    f'\n\n{_HEADER}\r\n1,2,2026-01-05,3.5, padded ,"a, ""b"""\r\n\r\n1,2,x,3.5,,""',
    f'{_HEADER}\n{_HEADER}\n   \n1,2\n1,2,3,4,5,6,7\n1,2,3,4,5,"open\n1,2,3,4,"a"b,6\n,,,,,\n',
    f'{_HEADER}\n1,2,3,n/a,5,6\n1,2,3,"12,50",5,6\n+1,2,3,4,5,6\n1,2,3,1e3,5,6\n1, 2,3,4,5,6\n',
    f'{_HEADER}\n9223372036854775807,-0,3,-0.5,5" nail,a\rb\n9223372036854775808,2,3,4,5,6\n',
    'fee,"amount",amount,Amount,,source_file,a.b `c`\n0.25,1,2,3,4,5,6\n',
    'currency,transaction_id,booked\nUSD,7,2026-01-05T10:00:00Z\n"'
    + 'é""' * 9000
    + '",8,\n',
]

MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        "heartbeat",
        "[]",
        "7",
        '"text"',
        "null",
        "{}",
        " {} ",
        "{} {}",
        "{},{}",
        "{}]",
    ),
    *(
        '{"amount":1',
        "{'amount':1}",
        '{"amount":01}',
        '{"amount":1} x',
        '[{"amount":1}]',
    ),
    '{"transaction_id":9223372036854775808,"account_id":1.0,"amount":1e2,"merchant":5}',
    '{"Transaction_id":1,"account_id":"2","amount":"3","channel":["POS"],"device":"phone"}',
    '{"transaction_id":-5,"amount":12,"merchant":"\\u00e9\\"","device":{"kind":7},"currency":true}',
]


def _generate_landing_rows(
    rng: random.Random, count: int, *choices: list
) -> list[tuple]:
    """Generate rows with random ingestion metadata, plus 10% duplicates to simulate replays."""
    seq_nums = rng.sample(range(10 * count), count)
    rows = [
        (*map(rng.choice, choices), rng.choice(ARRIVAL_TIMES), seq_num)
        for seq_num in seq_nums
    ]
    return rows + rng.choices(rows, k=count // 10)


def _generate_skewed_ids(count: int, hot: int = 0) -> list:
    return [None, *range(-1, count), *[1] * hot]


def _generate_messages(rng: random.Random) -> list[tuple]:
    start = datetime(2026, 4, 8, tzinfo=timezone.utc)
    messages = [(payload, start) for payload in MALFORMED_PAYLOADS]
    for _ in range(300):
        event_time = start + timedelta(hours=rng.randrange(0, 16 * 24, 3))
        fields = {
            "transaction_id": rng.choice(_generate_skewed_ids(20)),
            "account_id": rng.choice(_generate_skewed_ids(2)),
            "event_time": rng.choice([None, "unknown", *[event_time.isoformat()] * 10]),
            "amount": rng.choice([*AMOUNTS, "12.50"]),
            "channel": rng.choice(TEXTS),
            "device": rng.choice([None, {"kind": "watch", "release": 3}]),
        }
        for _ in range(rng.choice([1, 1, 1, 3])):
            delay = timedelta(hours=rng.choice([-3, 0, 0, 1, 3, 24, 27, 200]))
            messages.append((json.dumps(fields), event_time + delay))
    return [
        (offset, rng.choice(TEXTS), *message) for offset, message in enumerate(messages)
    ]


def _generate_changes(rng: random.Random) -> list[tuple]:
    timestamps = [
        *ARRIVAL_TIMES,
        *(ARRIVAL_TIMES[0] + timedelta(days=9 * i) for i in range(50)),
    ]
    commit_times = [rng.choice(ARRIVAL_TIMES) for _ in range(250)]
    rows = []
    for change_id in rng.sample(range(5000), 500):
        operation = rng.choice(
            ["INSERT", "INSERT", "UPDATE", "UPDATE", "DELETE", "delete"]
        )
        values = map(
            rng.choice,
            (["Kite", "kite", None], ["toys ", None], [None, 5.0, 5.0, 7.25]),
        )
        commit_version = rng.randrange(len(commit_times))
        product_id = rng.choice(_generate_skewed_ids(40, hot=25)[1:])
        change = (change_id, product_id, operation, *values, rng.choice(timestamps))
        rows.append((*change, commit_version, commit_times[commit_version]))
    return rows + rng.choices(rows, k=50)


def generate_edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def generate_rows_with_ids(count: int, *choices: list) -> list[tuple]:
        return [(row_id, *map(rng.choice, choices)) for row_id in range(count)]

    linkable_ssns = [*SSNS, *(f"901-00-{i:04d}" for i in range(90))]
    linkable_emails = [*EMAILS, *(f"m{i}@x.example" for i in range(90))]
    phones = [None, "", "555", "(000) 555-0100", "555 🙂🙂🙂🙂🙂"]
    customer_choices = (
        TEXTS,
        TEXTS,
        linkable_emails,
        phones,
        linkable_ssns,
        DATES,
        ADDRESSES,
        TEXTS,
        STATES,
    )
    account_choices = (
        [None, "007", "000000000042"],
        [*TEXTS, " credit"],
        AMOUNTS,
        [*TEXTS, " active "],
    )
    transaction_choices = (
        TIMESTAMP_STRINGS,
        TEXTS,
        AMOUNTS,
        [*TEXTS, "unknown"],
        TEXTS,
        FREE_TEXTS,
    )
    account_ids = [*_generate_skewed_ids(170, 80), *[None] * 9]
    file_names = ["a.csv", "A.csv", "_b", "c/d", *map(str, range(20))]
    categories = [*TEXTS, "Toys", "Electronics", "Unknown", "..", "%2F=:", "y" * 400]
    order_dates = [None, *(timestamp.date() for timestamp in ARRIVAL_TIMES)]
    principals = [
        "auditor@bank.example",
        "helpdesk@bank.example",
        "analyst@bank.example",
        "x",
        "X",
    ]
    return {
        "bank_customers": _generate_landing_rows(
            rng,
            150,
            _generate_skewed_ids(80),
            *customer_choices,
            [None, "00501"],
            DATES,
        ),
        "bank_accounts": _generate_landing_rows(
            rng,
            300,
            _generate_skewed_ids(150),
            _generate_skewed_ids(90, 40),
            _generate_skewed_ids(14),
            *account_choices,
            DATES,
        ),
        "bank_branches": _generate_landing_rows(
            rng, 30, _generate_skewed_ids(12), TEXTS, TEXTS, STATES, TEXTS, DATES
        ),
        "bank_transactions": _generate_landing_rows(
            rng, 900, _generate_skewed_ids(400, 200), account_ids, *transaction_choices
        ),
        "products": _generate_landing_rows(
            rng, 200, _generate_skewed_ids(90), FREE_TEXTS, categories, AMOUNTS
        ),
        "product_changes": _generate_changes(rng),
        "bus_messages": _generate_messages(rng),
        "landing_files": [
            (i - 3, rng.choice(file_names), timestamp, text)
            for i, (text, timestamp) in enumerate(
                (text, rng.choice(ARRIVAL_TIMES)) for text in CSV_UPLOADS * 3
            )
        ],
        "inventory": [
            (
                product_id,
                location,
                rng.choice([None, -1, 0, 4, 9, 10, 49, 50, 2**31 - 1]),
            )
            for product_id in range(100)
            for location in rng.sample(["north", "North", ""], rng.randrange(4))
        ],
        "shop_orders": generate_rows_with_ids(
            600,
            _generate_skewed_ids(30, 20),
            _generate_skewed_ids(60, 30),
            [None, -1, 1, 2, 101],
            AMOUNTS,
            AMOUNTS,
            order_dates,
        ),
        "query_history": generate_rows_with_ids(
            300,
            FREE_TEXTS,
            [None, "ann", "ann", "ANN"],
            ["FAILED", "FAILED", "failed", "FINISHED"],
            FREE_TEXTS,
            ARRIVAL_TIMES,
            [None, *range(50), 10**9],
        ),
        "access_grants": [
            ("auditor@bank.example", "compliance", " * "),
            ("nobody", "trainee", None),
            *[
                (
                    rng.choice(principals),
                    rng.choice(["support", "analyst", "Support"]),
                    state,
                )
                for state in rng.choices(STATES[:-1], k=10)
            ],
        ],
    }


def write_datasets(folder: Path, datasets: dict[str, list[tuple]]) -> str:
    """Write every raw dataset to `folder` as Parquet. Those missing from `datasets` are empty."""
    for name, ddl in DATASET_SCHEMAS.items():
        fields = [column.split() for column in ddl.split(",")]
        schema = pa.schema(
            [(field, _ARROW_TYPES[data_type]) for field, data_type in fields]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in datasets.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)
