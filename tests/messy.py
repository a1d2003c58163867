"""Generate a random dataset with a high rate of edge cases. All ids and malformed lines are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from lastleg.schema import NORMAL_PATH, Status
from tests.builders import Event, write_dataset

REQUESTORS = (
    ["guest"] * 8
    + [f"R{i}" for i in range(20)]
    + ["r1", " R1", "Ré", "\t", "R" * 256, "", "  "]
)
# The last two ids sort in opposite orders by code point and by UTF-16 code unit.
PARTNERS = ["P0"] * 4 + [
    "P1",
    "P2",
    "P3",
    "P4",
    "p1",
    "R1",
    'P,"q"',
    "é" * 101,
    " ",
    "",
    "\uffee",
    "\U0001f6f5",
]
PINS = [1] * 5 + [2, 2, 3, 4, 5, 6, 0, -7, None]
AREAS = [
    (1, "North", "Ash"),
    (2, "North", "Ash"),
    (3, None, "Ash"),
    (4, "North", "Birch"),
    (9, "South", "Birch"),
]

_NORMAL_STATUS_PATH = [status.name for status in NORMAL_PATH]
_STATUS_PATHS = [_NORMAL_STATUS_PATH] * 4 + [
    [*_NORMAL_STATUS_PATH[:3], "Dropped", *_NORMAL_STATUS_PATH],
    [
        *_NORMAL_STATUS_PATH[:2],
        "Dropped",
        *_NORMAL_STATUS_PATH[:2],
        "Dropped",
        *_NORMAL_STATUS_PATH[:4],
        "DelayedatPickup",
        "Cancelled",
    ],
    [_NORMAL_STATUS_PATH[0], "Cancelled"],
    [*_NORMAL_STATUS_PATH[:7], "DeliveryFailed", "ReturningtoStore", "Returned"],
    [
        *_NORMAL_STATUS_PATH[:6],
        "DeliveryFailed",
        *_NORMAL_STATUS_PATH[5:],
        "Delivered",
        "Cancelled",
    ],
    _NORMAL_STATUS_PATH[:1],
]
# Just before year and month boundaries and both daylight saving time transitions.
_START_TIMES = [
    datetime(2024, 11, 3, 0, 50),
    datetime(2024, 12, 31, 23, 45),
    datetime(2025, 1, 29, 23, 50),
    datetime(2025, 2, 28, 23, 50),
    datetime(2025, 3, 9, 1, 50),
]
_GAP_SECONDS = [0, 0, 1, 20, 60, 60, 120, 127, 300, 300, 600, 601, -200, 900, 3600]
_BAD_LINES = [
    "",
    "R1,O1,P1,1,Accepted",
    'R1,"O1,P1,1,Accepted,2025-01-01 10:00:00',
    'R1,"O1"x,P1,1,Accepted,2025-01-01 10:00:00',
    "R1,O1,P1,,Accepted,2025-01-01 10:00:00",
    "R1,O1,P1,2147483648,Accepted,2025-01-01 10:00:00",
    "R1,O1,P1,1,Accepted,2025-02-30 10:00:00",
    "R1,O1,P1,1,Accepted,2025-1-1 10:00:00",
]


def write_messy_dataset(output_dir: Path, seed: int) -> str:
    rng = Random(seed)
    events = generate_messy_events(rng, orders=320)
    log = events[: -len(events) // 4]
    late_events = events[-len(events) // 4 :]
    new_events = [
        row._replace(order_id=row.order_id and f"N{row.order_id}")
        for row in generate_messy_events(rng, orders=60)
    ]
    feed = generate_messy_feed(
        rng,
        late_events + new_events + rng.sample(log, 30) + rng.sample(late_events, 30),
    )
    return write_dataset(
        output_dir, log, feed, _generate_csv_lines(rng, new_events), AREAS
    )


def generate_messy_events(rng: Random, orders: int) -> list[Event]:
    """Generate shuffled events for `orders` random orders, plus edge cases such as a hot key from a stuck app."""
    events = [
        row
        for i in range(orders)
        for row in _generate_order_events(rng, f"O{i}", rng.choice(_STATUS_PATHS))
    ]
    events += _generate_order_events(
        rng, "stuck", [rng.choice(list(Status)).name for _ in range(250)]
    )
    events += _generate_ranked_partner_events()
    events += _generate_order_events(rng, "", _NORMAL_STATUS_PATH) + [events[0]] * 70
    events += [row._replace(order_id=None) for row in rng.sample(events, 70)]
    events.append(Event("undated", "U", "unstated", 1, None, None))
    events.append(Event("orderless", None, "P1", 1, "Cancelled", _START_TIMES[0]))
    rng.shuffle(events)
    return events


def generate_messy_feed(rng: Random, events: list[Event]) -> list[tuple]:
    """Generate feed rows across two loads, with arrival lags on both sides of every threshold."""
    lag_seconds = [-5, 0, 0, 30, 60, 61, 3600, 3601, 86400, 86401]
    return [
        (
            7 * i,
            rng.choice([2, 5]),
            (row.event_ts or _START_TIMES[0])
            + timedelta(seconds=rng.choice(lag_seconds)),
            *row,
        )
        for i, row in enumerate(rng.sample(events, len(events)))
    ]


def _generate_order_events(
    rng: Random, order_id: str, status_path: list[str]
) -> list[Event]:
    requestor, partner, pin = (
        rng.choice(values) for values in (REQUESTORS, PARTNERS, PINS)
    )
    event_ts = rng.choice(_START_TIMES) + timedelta(
        days=rng.choice([0, 0, 0, 0, 1, 7, -14, 30])
    )
    events = []
    for status in status_path:
        event_ts += timedelta(
            seconds=rng.choice(_GAP_SECONDS) if rng.random() < 0.99 else 200_000
        )
        if status == "Accepted" or rng.random() < 0.03:
            partner = rng.choice(PARTNERS)
        if rng.random() < 0.03:
            requestor = rng.choice(REQUESTORS)
            pin = rng.choice(PINS)
        is_unassigned = status == "PendingAssignment" and rng.random() < 0.8
        row = Event(
            requestor,
            order_id,
            "" if is_unassigned else partner,
            pin,
            _spelling(rng, status),
            event_ts,
        )
        if rng.random() < 0.08:
            row = row._replace(**{rng.choice(Event._fields): None})
        conflicting_row = row._replace(
            partner_id=rng.choice([*PARTNERS, None]), pin_code=rng.choice(PINS)
        )
        events += rng.choices(
            [[row], [], [row, row], [row, conflicting_row]], [85, 5, 5, 5]
        )[0]
    return events


def _generate_ranked_partner_events() -> list[Event]:
    """Generate enough fast deliveries in one PIN and month for several partners to be ranked, with ties."""
    return [
        Event(
            "guest",
            f"Q{i}",
            f"F{i % 8}",
            2,
            status,
            _START_TIMES[0] + timedelta(hours=i, minutes=minutes),
        )
        for i in range(90)
        for status, minutes in (("PendingAssignment", 0), ("Delivered", 20 + i % 4))
    ]


def _spelling(rng: Random, status: str) -> str:
    variants = [
        status.lower(),
        status.upper(),
        status.replace("e", "É"),
        status.replace("e", "e\u0301"),
        f"{status} ",
        "",
    ]
    return (
        status if rng.random() < 0.88 else rng.choice([*variants, "ring twice, " * 20])
    )


def _generate_csv_lines(rng: Random, events: list[Event]) -> list[tuple]:
    def format_field(value: object, quote_all: bool) -> str:
        text = "\\N" if value is None else str(value)
        needs_quotes = value is not None and (quote_all or "," in text or '"' in text)
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def sample_lines(quote_all: bool) -> list[str]:
        return [
            ",".join(format_field(value, quote_all) for value in row)
            for row in rng.sample(events, 60)
        ]

    files = {
        "plain.csv": sample_lines(False),
        "_all quoted: 100%+[é].csv": sample_lines(True),
        "broken.csv": sample_lines(False) + _BAD_LINES,
        "header only.csv": [],
    }
    files["sent again.csv"] = files["plain.csv"][::-1]
    return [
        (name, line_number, text)
        for name, body in files.items()
        for line_number, text in enumerate(["h", *body], start=1)
    ]
