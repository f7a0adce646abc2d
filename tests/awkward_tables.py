"""Small synthetic input tables with a high density of edge cases.

Values are sampled from short lists of round numbers and month-boundary dates, so that exact ties, band
boundaries, sums that cancel out, nulls, duplicates and near-identical IDs all occur frequently.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from pathlib import Path
from random import Random

from tests.helpers import write_tables

NAMES = [
    None,
    "",
    "Plain",
    " padded ",
    'The "Quoted", Ltd.',
    "Two\nlines",
    "Back\\slash\\",
    "商会 𝄞",
    "#1",
    "a\r\nb",
]
CREDIT_VALUES = [
    None,
    0,
    0,
    "0.01",
    "0.5",
    1,
    10,
    10,
    30,
    50,
    55,
    60,
    100,
    110,
    120,
    "120.01",
    -1,
    -10,
    -100,
]
AMOUNTS = [None, 0, 100, 100, "100.50", 200, 1_000_000, 3_000_000, -100]
COMMITMENTS = [None, 0, 1, 100, 100, 300, 750, 1500, -100]
REGIONS = [None, "", "EMEA", "EMEA", "emea", "West"]
SEGMENTS = [None, "Enterprise", "Enterprise", "Mid-Market"]
INDUSTRIES = [None, "", "Software", "Software", "software "]
HEALTH_COLORS = ["Green"] * 4 + ["Yellow", "Red", "green", None]
TICKET_TEXTS = [*NAMES, "Urgent: export fails"]
SENTIMENTS = [None, "negative", "neutral", "positive", "Positive"]
CSV_FIELD_VALUES = [
    ["L1", "", '"L,1"', '"L ""1"""', 'L"1', '"L1', '""', '""""', "log_id"],
    ["A1", "", " A1 ", '"A1"', '"A1"x', "Süd\r"],
    [
        "2025-02-28",
        "2025-02-29",
        "2024-02-29",
        '"2025-01-01"',
        "",
        "2025-1-1",
        " 2025-01-01",
        "0000-01-01",
        "2025",
    ],
    [
        "1",
        "-0.5",
        "1.234",
        "",
        '"12.50"',
        "1.",
        ".5",
        "+1",
        "1e3",
        "٣",
        "9" * 12,
        "9" * 17,
        "1\n",
        "1,2",
    ],
]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    """Write all input tables to ``folder`` and return its path."""
    rng = Random(seed)
    pick = rng.choice
    rep_ids = [f"R{index}" for index in range(8)] + ["r1", "É"]
    account_ids = [f"A{index:02}" for index in range(60)] + ["", "a01"]
    orphan_ids = [None, None, "A01 ", "GHOST_1", "GHOSTX1", "ghost_1", "LOST"]
    product_ids = [None, "P1", "P1", "P2", "P3", "p1"]

    def pick_date(null_rate: float = 0.04) -> date | None:
        if rng.random() < null_rate:
            return None
        year, month = divmod(2025 * 12 + rng.randint(-2, 13), 12)
        return date(year, month + 1, 1) + timedelta(
            days=pick([-2, -1, -1, 0, 0, 1, 2, 14])
        )

    def pick_account_id() -> str | None:
        return (
            pick(orphan_ids)
            if rng.random() < 0.08
            else account_ids[int(rng.random() ** 2 * len(account_ids))]
        )

    def pick_rep_id() -> str | None:
        return pick([*rep_ids, "R0", "R0", None, "R99"])

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def pick_contract_dates() -> tuple[date | None, date | None]:
        if rng.random() < 0.3:
            return date(2025, 1, 1), pick([date(2025, 12, 31), date(2099, 12, 31)])
        if rng.random() < 0.7:
            return tuple(sorted([pick_date(0), pick_date(0)]))
        return pick_date(0.2), pick_date(0.2)

    def make_usage_row(index: int) -> tuple:
        usage_date = pick_date()
        received_at = datetime.combine(
            (usage_date or pick_date(0)) + timedelta(pick([-1, 1, 1, 7, 8, 60])),
            pick([time.min, time.max]),
        )
        log_id = f"L{index - pick([0, 0, 0, 0, 1])}"
        return (
            log_id,
            pick_account_id(),
            usage_date,
            pick(CREDIT_VALUES),
            pick(product_ids),
            received_at,
        )

    def make_csv_line(line_id: int) -> tuple:
        text = ",".join(
            pick(choices[:1] * 6 + choices)
            for choices in CSV_FIELD_VALUES[: pick([4] * 9 + [3])]
        )
        return (
            line_id,
            f"file{line_id % 3}.csv",
            pick([text] * 12 + [text + "\r", text + "\r\r", None, "", "\r"]),
        )

    usage_by_key = {(row[0], row[-1]): row for row in map(make_usage_row, range(1200))}
    return write_tables(
        folder,
        csm_reps=[
            (rep_id, pick(NAMES), pick(REGIONS), pick(SEGMENTS)) for rep_id in rep_ids
        ],
        accounts=add_duplicates(
            [
                (account_id, pick(NAMES), pick(INDUSTRIES), pick_rep_id())
                for account_id in [*account_ids, "IDLE", None]
            ]
        ),
        contracts=[
            (
                f"C{index}",
                account_id,
                *pick_contract_dates(),
                pick(AMOUNTS),
                pick(COMMITMENTS),
            )
            for index, account_id in enumerate(
                [*account_ids[5:], "IDLE", *(pick_account_id() for _ in range(70))]
            )
        ],
        daily_usage_logs=add_duplicates(list(usage_by_key.values())),
        health_snapshots=add_duplicates(
            [
                (
                    pick(HEALTH_COLORS),
                    pick_account_id(),
                    pick_date(),
                    pick(CREDIT_VALUES),
                )
                for _ in range(900)
            ]
        ),
        usage_csv_lines=[make_csv_line(line_id) for line_id in range(400)],
        product_purchases=add_duplicates(
            [(pick_account_id(), pick(product_ids), pick_date(0.2)) for _ in range(150)]
        ),
        support_tickets=[
            (
                f"T{index}",
                pick_account_id(),
                pick([None, 1, 2, 3, 4]),
                pick_date(),
                pick_date(0.2),
                pick(TICKET_TEXTS),
            )
            for index in range(250)
        ],
        book_assignments=add_duplicates(
            [(pick_rep_id(), pick_date()) for _ in range(30)]
            + [("R0", "2025-07-05"), ("R0", "2025-07-06")]
        ),
        expert_reviews=add_duplicates(
            [
                (pick_account_id(), pick_date(), pick([None, True, False]))
                for _ in range(250)
            ]
        ),
        renewals=add_duplicates(
            [
                (pick_account_id(), pick_date(), pick([None, True, True, False]))
                for _ in range(400)
            ]
        ),
        csm_actions=add_duplicates(
            [
                (
                    pick_rep_id(),
                    pick_account_id(),
                    pick_date(),
                    pick([None, "acted", "dismissed"]),
                )
                for _ in range(250)
            ]
        ),
        labelled_tickets=[
            (
                index,
                pick_date(),
                pick(TICKET_TEXTS),
                pick(SENTIMENTS),
                pick([None, True, False]),
                None,
                True,
            )
            for index in range(120)
        ],
    )
