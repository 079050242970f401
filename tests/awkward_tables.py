"""Small synthetic test tables with far more edge cases than real data.

One user has a third of the events, and one event is heavily duplicated. Timestamps tie and fall on
window boundaries, and strings contain delimiters, quotes, line breaks and reserved names.
"""

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairtouch.functions.times import DAY_MS, HOUR_MS
from fairtouch.sources.tables import SCHEMAS, table_path
from tests.support import T0, ms_to_datetime

SHARED_USER_ID = 7
PLAIN_SOURCES = ["a", "b", "c"]
EDGE_CASE_STRINGS = [
    *(None, "", " ", "null", "NULL", "A", " a", "a=>b", "x_>>_y", "_>>", "=", ">", "#"),
    *(
        'say "hi", ok',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r",
        "é",
        "é",
        "～",
        "\U0001f600",
    ),
    *("singleGoal", "(other)", "(start)", "(conversion)"),
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    return write_tables(
        folder,
        touch_events=_touch_events(rng),
        conversion_paths=_paths(rng, 260),
        open_paths=_paths(rng, 200),
        tagged_histories=_histories(rng),
        path_files=_path_files(rng),
        identity_links=_links(rng),
        ad_costs=_costs(rng),
        report_requests=_requests(),
        events=_raw_events(rng),
        trial_events=_touch_events(rng),
        campaign_holdouts=_draws(rng),
    )


def write_tables(folder: Path, **records_by_table: list[dict]) -> str:
    """Write every input table as Parquet. Tables without supplied records are written empty."""
    for table_name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        arrow_table = pa.Table.from_pylist(records_by_table.get(table_name, []), schema)
        pq.write_table(arrow_table, table_path(folder, table_name))
    return str(folder)


def _choose_with_edge_cases(
    rng: random.Random,
    values: list,
    edge_cases: list = EDGE_CASE_STRINGS,
    rate: float = 0.08,
):
    return rng.choice(edge_cases if rng.random() < rate else values)


def _boundary_timestamp(rng: random.Random) -> int:
    """Return a random timestamp within one millisecond of midnight or noon at UTC+03:00."""
    return (
        T0
        - 3 * HOUR_MS
        + rng.randrange(-16, 74) * 12 * HOUR_MS
        + rng.choice([-1, 0, 0, 0, 1])
    )


def _touch_events(rng: random.Random) -> list[dict]:
    boundaries = [24 * HOUR_MS, 72 * HOUR_MS, 30 * DAY_MS, 0, -HOUR_MS]
    boundary_delays = [
        boundary + offset for boundary in boundaries for offset in (-0.001, 0, 0.001)
    ]
    burst_touches = [(1000, T0 + 9 * DAY_MS)] * 61 + [(1001, T0 + 9 * DAY_MS)] * 60
    other_touches = [
        (
            _choose_with_edge_cases(
                rng, [SHARED_USER_ID] * 30 + list(range(-5, 45)), [None], 0.02
            ),
            _boundary_timestamp(rng),
        )
        for _ in range(1100)
    ]
    events = []
    for event_id, (user_id, ts_ms) in zip(
        rng.sample(range(-100, 5000), 1221), burst_touches + other_touches
    ):
        delay_ms = _choose_with_edge_cases(
            rng, [0, 5, 12 * HOUR_MS, 60 * HOUR_MS], boundary_delays, 0.25
        )
        known_platforms = ["adriver", "dcm", "ga", "bq"]
        is_burst = (user_id or 0) >= 1000
        events.append(
            {
                "event_id": event_id,
                "user_id": user_id,
                "ts_ms": (
                    ts_ms
                    if is_burst
                    else _choose_with_edge_cases(
                        rng, [ts_ms], [ts_ms // 1000, -5], 0.01
                    )
                ),
                "received_at": ms_to_datetime(ts_ms) + timedelta(milliseconds=delay_ms),
                "src": (
                    "ga"
                    if is_burst
                    else _choose_with_edge_cases(
                        rng, known_platforms, [None, "", "GA", "dcm "], 0.03
                    )
                ),
                "interaction_type": _choose_with_edge_cases(
                    rng, ["view", "click", "pageview"]
                ),
                "utm_source": _choose_with_edge_cases(rng, PLAIN_SOURCES),
                "utm_medium": _choose_with_edge_cases(rng, ["cpc", "video"], rate=0.04),
                "utm_campaign": _choose_with_edge_cases(
                    rng, ["winter", "brand"], rate=0.04
                ),
                "utm_content": _choose_with_edge_cases(
                    rng, [None, "banner"], rate=0.02
                ),
                "utm_term": _choose_with_edge_cases(rng, [None], rate=0.02),
                "profile_id": _choose_with_edge_cases(rng, ["1"]),
                "ga_sessioncount": _choose_with_edge_cases(rng, ["1", "2"]),
                "creative_id": _choose_with_edge_cases(rng, ["10", "9", "8", "7"]),
                "ad_id": _choose_with_edge_cases(rng, ["5"]),
                "product_name": _choose_with_edge_cases(
                    rng, ["cards", "cards", "loans", "leasing"]
                ),
                "goal": _choose_with_edge_cases(
                    rng, ["0"] * 6 + ["1", "1", "2"], [None, "", "null", "01", "11"]
                ),
                "revenue_cents": rng.choice([None, 0, -40, 999, 123_456]),
            }
        )
    duplicated_event = next(
        row for row in events if row["user_id"] == SHARED_USER_ID and row["goal"] == "1"
    )
    rows = events + rng.sample(events, 80) + [duplicated_event] * 400
    rng.shuffle(rows)
    return rows


def _channel(rng: random.Random) -> str:
    fields = [
        _choose_with_edge_cases(rng, PLAIN_SOURCES, rate=0.2),
        rng.choice(["cpc", "video"]),
        "winter",
        None,
    ]
    selected_fields = fields[: rng.choice([1, 4, 4])]
    return "_>>_".join("null" if text is None else text for text in selected_fields)


def _path_strings(rng: random.Random) -> tuple[str | None, str | None]:
    length = _choose_with_edge_cases(rng, [1, 1, 2, 3, 5], [20, 49, 90], 0.012)
    path = "=>".join(_channel(rng) for _ in range(length))
    timestamps = [
        T0 + rng.randrange(20) * DAY_MS + rng.randrange(DAY_MS) for _ in range(length)
    ]
    timeline = "=>".join(
        map(str, _choose_with_edge_cases(rng, [sorted(timestamps)], [timestamps]))
    )
    edge_case_paths = [
        None,
        "",
        "=>",
        "=>=>",
        f"{path}=>",
        f"=>{path}",
        f"{path}=>=>x",
        f"{path}=>\n",
    ]
    edge_case_timelines = [
        None,
        "",
        "=>",
        f"{timeline}=>=>",
        f"{timeline}\n",
        f"=>{timeline}",
        "0",
        "007",
    ]
    edge_case_timelines += ["9" * 13, "1" * 14, "-5", "1e3", " 1", "٣"]
    return (
        _choose_with_edge_cases(rng, [path] * 9 + ["singleGoal"], edge_case_paths),
        _choose_with_edge_cases(rng, [timeline], edge_case_timelines, 0.2),
    )


def _paths(rng: random.Random, count: int) -> list[dict]:
    return [
        dict(zip(("user_pathr", "timeline"), _path_strings(rng)))
        | {
            "path_id": path_id,
            "product_name": _choose_with_edge_cases(
                rng, ["cards", "loans"], [None, ""]
            ),
            "exported_at": ms_to_datetime(T0 + rng.randrange(36) * DAY_MS),
        }
        for path_id in range(count)
    ]


def _histories(rng: random.Random) -> list[dict]:
    def generate_entry():
        tag = rng.choice(["::_get@no_conv"] * 3 + ["::_get@conv"])
        malformed_entries = [
            None,
            {},
            {"a": 1},
            {f"a{tag}": None},
            {f"a{tag}": 1, f"b{tag}": 2},
        ]
        malformed_entries += [
            {"a::_GET@CONV": 1},
            {f"a{tag}\n": 1},
            {f"a::_get@no_conv{tag}": 1},
            {tag: 1},
        ]
        return _choose_with_edge_cases(
            rng,
            [{_channel(rng) + tag: _boundary_timestamp(rng)}],
            malformed_entries,
            0.03,
        )

    histories = [
        [generate_entry() for _ in range(rng.randrange(12))] for _ in range(120)
    ] + [None]
    return [
        {"user_id": user_id, "history": entries}
        for user_id, entries in enumerate(histories)
    ]


def _path_files(rng: random.Random) -> list[dict]:
    def format_csv_field(text: str | None) -> str:
        text = (text or "").replace("\n", "").replace("\\", "")
        needs_quotes = "," in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '\\"') + '"' if needs_quotes else text

    def generate_csv_text() -> str:
        edge_case_headers = ["timeline,user_pathR", 'x,"USER_PATHR",Timeline,timeline']
        edge_case_headers += ["user_path,timeline", " user_pathR,timeline", ""]
        header = _choose_with_edge_cases(
            rng, ["user_pathR,timeline"], edge_case_headers, 0.5
        )
        lines = [""] * rng.randrange(2) + [header]
        for _ in range(rng.randrange(6)):
            line = ",".join(map(format_csv_field, _path_strings(rng)))
            edge_case_lines = [f"v,{line}", f"{line},,z", "", "lone", " ", ","]
            lines.append(_choose_with_edge_cases(rng, [line], edge_case_lines, 0.4))
        line_ending = rng.choice(["\n", "\r\n"])
        return line_ending.join(lines) + rng.choice([line_ending, ""])

    return [
        {
            "file_id": file_id,
            "file_name": f"paths_{rng.randrange(30)}.csv",
            "delivered_at": ms_to_datetime(T0 + rng.randrange(6) * DAY_MS),
            "csv_text": generate_csv_text(),
        }
        for file_id in range(90)
    ]


def _links(rng: random.Random) -> list[dict]:
    chain = rng.sample(range(100, 160), 60)
    edges = [
        *zip(chain, chain[1:]),
        (chain[0], 3),
        (4, 4),
        (5, None),
        (900, None),
        (901, 901),
    ]
    edges += [(SHARED_USER_ID, linked_id) for linked_id in (-5, 20, 21, 200, 201)]
    edges += [(30, 31), (31, 30), (30, 31), (31, 32), (32, 30)]
    return [
        {"user_id": user_id, "linked_user_id": linked_id}
        for user_id, linked_id in edges
    ]


def _costs(rng: random.Random) -> list[dict]:
    versions = [
        {
            "cost_id": rng.randrange(220),
            "reported_at": ms_to_datetime(T0 + offset_ms),
            "spend_date": date(2024, 1, 1 + rng.randrange(20)),
            "utm_source": _choose_with_edge_cases(rng, PLAIN_SOURCES),
            "utm_medium": _choose_with_edge_cases(rng, ["cpc", "video"]),
            "utm_campaign": _choose_with_edge_cases(rng, ["winter"]),
            "cost_cents": _choose_with_edge_cases(
                rng, [rng.randrange(1, 9000)], [None, 0, -700], 0.2
            ),
        }
        for offset_ms in range(300)
    ]
    return versions + versions[:20]


def _requests() -> list[dict]:
    defaults = {
        "date_thold": "2024-01-03",
        "date_start": "2024-01-10",
        "date_finish": "2024-01-25",
        "target_numbers": "1",
        "product_name": "cards, loans,cards",
        "source_platform": "adriver,dcm,ga,bq",
        "achieve_mode": "true",
        "channel_depth": "creative",
    }
    overrides = [
        {},
        {"product_name": "loans,cards"},
        {"achieve_mode": "FALSE", "channel_depth": "session"},
        {"achieve_mode": "false", "target_numbers": "0"},
        {"target_numbers": "0"},
        {
            "target_numbers": "2, 11,",
            "channel_depth": "Ad",
            "date_thold": "since 2023-12-25!",
        },
        {"product_name": "pensions"},
        {"source_platform": "ga,crm"},
        {"source_platform": ""},
        {"achieve_mode": "yes"},
        {"date_thold": "2023-11-31"},
        {"date_start": "10.01.2024"},
        {"date_finish": "2024-01-10"},
        {"channel_depth": None},
    ]
    return [
        defaults | override | {"request_id": request_id}
        for request_id, override in enumerate(overrides)
    ]


def _raw_events(rng: random.Random) -> list[dict]:
    return [
        {
            "event_id": rng.randrange(6),
            "ts": _choose_with_edge_cases(
                rng,
                [ms_to_datetime(T0) + timedelta(microseconds=rng.randrange(9))],
                [None],
            ),
            "user_id": _choose_with_edge_cases(rng, [1, 1, 2, 3], [None]),
            "event_type": _choose_with_edge_cases(
                rng, ["view", "click", "purchase", "zap"]
            ),
        }
        for _ in range(400)
    ]


def _draws(rng: random.Random) -> list[dict]:
    holdout_choices = {
        "winter": [True, False, None],
        "brand": [True, False],
        "null": [False],
        "x": [True],
    }
    assignments = [
        {
            "user_id": user_id,
            "utm_campaign": campaign,
            "assigned_ms": _boundary_timestamp(rng),
            "held_out": rng.choice(choices),
        }
        for campaign, choices in holdout_choices.items()
        for user_id in range(-5, 50)
    ]
    return assignments + assignments[:20]
