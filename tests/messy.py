"""Small random tables with frequent edge cases. All values, including corrupted ones, are synthetic.

Values come from small sets, so duplicate keys and boundary amounts and timestamps are common.
"""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tallyfolio import outcomes
from tallyfolio.sources import schemas
from tallyfolio.sources.schemas import Table

_AMOUNTS = ["100"] * 6 + [
    "104.99",
    "105",
    "107",
    "95",
    "1000",
    "1010",
    "0",
    "-100",
    "0.01",
    "49999999.99",
    None,
]
_EDGE_CASE_CURRENCIES = [
    "usd",
    "US_",
    "%%%",
    "U%",
    "U\\D",
    "U.D",
    "€",
    "   ",
    "US",
    "US ",
    "USD ",
    "",
    None,
]
_CURRENCIES = ["USD"] * 14 + ["EUR"] * 2 + _EDGE_CASE_CURRENCIES
_EDGE_CASE_LOCATORS = [
    "TBA   ",
    "TBA   ",
    "tba   ",
    "TBA",
    " TBA",
    "ÑAAB1",
    "ñaab1",
    "ÑAAB2",
    "123456",
    "",
    "      ",
    None,
]
_STATUSES = ["PENDING  "] * 9 + [
    " PENDING",
    "pending",
    "PENDING\t",
    "ON_HOLD",
    None,
    *outcomes.NAMES.values(),
]

# Timestamps on business rule boundaries, plus one in New York's daylight saving gap.
_BOUNDARY_TIMES = [
    datetime(2025, 1, 1),
    datetime(2024, 9, 1),
    datetime(2024, 11, 4),
    datetime(2024, 12, 2),
    datetime(2024, 3, 10, 2, 30),
]
_OFFSETS = [timedelta(0)] * 3 + [
    sign * step
    for sign in (1, -1)
    for step in (
        timedelta(microseconds=1),
        timedelta(minutes=30),
        *(timedelta(days=n) for n in (1, 2, 30, 60, 400)),
    )
]

_BAD_TEXT = {
    schemas.ID: [
        "",
        "  ",
        " 007 ",
        "0" * 45 + "3",
        "-1",
        "+2",
        "1.0",
        "1e3",
        "٣",
        "4\n",
        "9999999999",
        "10000000000",
    ],
    schemas.MONEY: [
        *["", " 12.345 ", "-0.005", "1.", ".5", "1.234,50", "1e3", "NaN", "\t1"],
        *[
            "99999999.994",
            "99999999.995",
            "-100000000",
            "9" * 50,
            "0" * 50 + "1." + "4" * 50,
        ],
    ],
    schemas.TIME: [
        *[
            "",
            "2024-02-30 00:00:00",
            "2023-02-29 10:00:00",
            "0000-01-01 00:00:00",
            "0001-01-01 00:00:00",
        ],
        *[
            "2024-01-01",
            "2024-01-01T10:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
        ],
        *[
            " 1582-10-10 01:02:03.4 ",
            "2024-01-01 10:00:00.1234567",
            "2024-1-1 10:00:00",
        ],
    ],
    schemas.TEXT: ["", "   ", "AB" + " " * 300, "ÑÑÑÑ", "€€", "remark " * 600],
}


class _DataGenerator(Random):
    def ids(self, count: int, start: int) -> list[int]:
        """Return unique, non-contiguous ids in random order, including a few outliers."""
        ids = self.sample(range(start, start + 2 * count), count - 3) + [
            start + 2**20,
            start + 2**45,
            -start,
        ]
        return self.sample(ids, count)

    def time(self) -> datetime | None:
        return (
            None
            if self.random() < 0.05
            else self.choice(_BOUNDARY_TIMES)
            + self.choice(_OFFSETS)
            + self.choice(_OFFSETS)
        )

    def booking(self, spread: int) -> dict:
        number = self.randrange(spread)
        locator = f"AB{number:04d}" if self.random() < 0.9 else f"ab{number:04d}"
        supplier_id = (
            max(number % 24 - 8, 1)
            if self.random() < 0.9
            else self.choice([1, 2, 3, 99, None])
        )
        if self.random() >= 0.9:
            locator = self.choice(_EDGE_CASE_LOCATORS)
        return {"record_locator": locator, "supplier_id": supplier_id}

    def supplier(self, id: int) -> dict:
        names = [
            f"Inn {id}",
            f"Inn {id}",
            f" INN  {id + 1} ",
            "Hôtel Ñ",
            "HÔTEL ñ",
            "Hotel N",
            " ",
            None,
        ]
        return {
            "id": id,
            "legal_name": self.choice(names),
            "tax_payer_id": self.choice(
                [f"ZZ-{id}", f"ZZ-{id}", f"zz.{id + 2}", "-", None]
            ),
            "country": self.choice(["AR"] * 12 + ["US", "US", None]),
            "conciliation_tolerance_perc": (
                "5" if id == 1 else self.choice(["5", "5", "7", "0", None])
            ),
            "conciliation_tolerance_max": (
                "10" if id == 1 else self.choice(["10", "10", "1000", "0", None])
            ),
            "status": self.choice(
                ["ACTIVE    ", " ACTIVE", "active", "INACTIVE  ", None]
            ),
        }

    def claim(self, id: int | None, spread: int = 500) -> dict:
        statement = self.choice(
            [f"S{self.randrange(150)}" + " " * self.randrange(3)] * 20
            + ["s1", "", "Ñ", None]
        )
        return {
            "id": id,
            **self.booking(spread),
            "amount": self.choice(_AMOUNTS),
            "currency": self.choice(_CURRENCIES),
            "statement_locator": statement,
            "status": self.choice(_STATUSES),
            "created": self.time(),
            "modified": self.time(),
        }

    def order(self, id: int) -> dict:
        return {
            **self.claim(id),
            **{
                column: self.choice(_AMOUNTS)
                for column in ("total_amount", "total_cost")
            },
            **{
                column: self.choice(_CURRENCIES)
                for column in ("total_amount_currency", "total_cost_currency")
            },
            "checkin": self.time(),
            "checkout": self.time(),
        }

    def decision(self, id: int, claim_ids: list[int], order_ids: list[int]) -> dict:
        status_id = self.choice([1, 2, 3, 4, 5, 5, 5, 5, 0, 9, None])
        return {
            "id": id,
            "hotel_statement_id": self.choice(
                [self.choice(claim_ids)] * 8 + [claim_ids[0], 5, None]
            ),
            "payment_order_id": self.choice(
                [self.choice(order_ids)] * 4 + [order_ids[0], 5, None, None]
            ),
            "conciliated_amount": self.choice(_AMOUNTS),
            "conciliated_amount_currency": self.choice(["USD", "USD", "EUR", None]),
            "adjustment_amount": self.choice(
                ["0", "0", "4.99", "-4.99", "-5", "-10", "-900", None]
            ),
            "status_id": status_id,
            "status": self.choice(
                [f" {outcomes.NAMES.get(status_id, 'VOID')}  "] * 9
                + ["conciliated", None]
            ),
            "created": self.time(),
            "modified": self.time(),
        }

    def message(self, message_id: int, claim_ids: list[int]) -> dict:
        version = self.claim(None, spread=self.choice([500, 620]))
        claim_id = self.choice(
            [self.choice(claim_ids), self.randrange(150), self.randrange(150)] * 5
            + [None]
        )
        received = (
            (version["modified"] or _BOUNDARY_TIMES[0])
            + self.choice(_OFFSETS)
            + self.choice(_OFFSETS)
        )
        return {
            **version,
            "message_id": message_id,
            "hotel_statement_id": claim_id,
            "received": received,
        }

    def dump(self, table: Table, rows: list[dict]) -> list[dict]:
        def serialize(value, dtype: str) -> str | None:
            if self.random() < 0.03:
                return self.choice(_BAD_TEXT[dtype])
            return (
                None
                if value is None
                else f"{Decimal(value):.2f}" if dtype == schemas.MONEY else str(value)
            )

        lines = [
            {
                column: serialize(row.get(column), dtype)
                for column, dtype in table.columns.items()
            }
            for row in rows
        ]
        lines += self.sample(lines, len(lines) // 10)
        for column, dtype in table.columns.items():
            lines += [
                {"id": str(self.randrange(10**6)), column: bad_value}
                for bad_value in _BAD_TEXT[dtype]
            ]
        return [
            {**line, "line_no": line_no}
            for line, line_no in zip(lines, self.ids(len(lines), 1))
        ]


def tables(seed: int) -> list[tuple[Table, list[dict]]]:
    """Generate all input tables with only the guarantees of real data: unique ids and identical redeliveries."""
    generator = _DataGenerator(seed)
    suppliers = [generator.supplier(id) for id in range(1, 31)]
    claim_ids = generator.ids(600, 2_200_000_000)
    order_ids = generator.ids(450, 3_000_000_000)
    claims = [generator.claim(id) for id in claim_ids]
    orders = [generator.order(id) for id in order_ids]
    ledger = [
        generator.decision(id, claim_ids, order_ids)
        for id in generator.ids(450, 6_000_000_000)
    ]
    messages = [
        generator.message(id, claim_ids) for id in generator.ids(300, 40_000_000_000)
    ]
    feed = generator.sample(messages + generator.choices(messages, k=80), 380)
    return [
        (schemas.SUPPLIERS, suppliers),
        (schemas.FEED, feed),
        *((table, claims) for table in (schemas.CLAIMS, schemas.LEGACY_CLAIMS)),
        *((table, orders) for table in (schemas.ORDERS, schemas.LEGACY_ORDERS)),
        *((table, ledger) for table in (schemas.LEDGER, schemas.LEGACY_LEDGER)),
        *(
            (dump.lines, generator.dump(dump.target, rows))
            for dump, rows in zip(schemas.DUMPS, (suppliers, orders, claims))
        ),
    ]
