"""Test data for a small synthetic agency with frequent data quality issues.

All malformed numbers, dates and files below are synthetic.
"""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal

from martwright import tables
from martwright.tables import Table
from tests.support.building import OLD_TIMESTAMP, staged

NAMES = [
    *(
        "Acme",
        "acme",
        "Acme ",
        " Acme",
        "Café",
        "Cafe\u0301",
        "Ромашка",
        "\U0001f600",
        "～",
    ),
    *(
        'Say "hi", then',
        '"',
        "back\\slash\\",
        "two\nlines",
        "two\r\nlines",
        "#1",
        "NA",
        "null",
        "",
        " ",
        None,
    ),
]
INVALID_INTEGERS = [
    None,
    "",
    " ",
    "nan",
    "3.0",
    "12e2",
    "1 2",
    "３",
    "2147483648",
    "7\n",
    "\t7",
    "+",
    "0x1F",
    "1_0",
]
EDGE_CASE_INTEGERS = ["+7", "007", " 12 ", "-3", "0", "-0", "0" * 30 + "5"]
INVALID_DECIMALS = [
    None,
    "",
    "nan",
    "12,50",
    "12e2",
    ".5",
    "5.",
    "1.2.3",
    "9" * 17,
    "9" * 16 + ".995",
    "9" * 60,
    "1\n",
]
EDGE_CASE_DECIMALS = [
    "12.345",
    "-12.345",
    "+0.005",
    " 7 ",
    "007.10",
    "0.004" + "9" * 50,
    "0" * 50 + "1.5",
    "999.995",
]
INVALID_DATES = [
    None,
    "",
    "2025-12-3",
    "2025-02-30",
    "0000-01-01",
    "2025-12-29 ",
    "29.12.2025",
    "2025-12-29T00:00",
]

CLIENT_IDS = [f"CL_{number}" for number in range(24)] + [
    "cl_1",
    "CL_1 ",
    "",
    "\U0001f600" * 50,
    "～",
]
CAMPAIGN_IDS = [f"CMP_{number}" for number in range(40)] + [
    "cmp_1",
    " CMP_1",
    "",
    'a,"b"',
]

STORED_DAYS = [date(2025, 9, 25) + timedelta(offset) for offset in range(98)]
EXTRACT_DAYS = [
    date(2025, 12, 20),
    date(2025, 12, 27),
    date(2026, 1, 2),
    date(2026, 1, 3),
    date(2026, 2, 1),
]
FILE_DAYS = [date(2025, 12, day) for day in (19, 22, 23, 25, 28, 29, 31)] + [
    *(date(2026, 1, day) for day in (1, 4, 5, 30)),
    *(date(2026, 2, day) for day in (1, 2, 3)),
]


class MessyDataGenerator:
    """Generates random rows for all input tables, deterministically for a given seed."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def tables(self) -> dict[Table, list[tuple]]:
        return {
            tables.DDS_CLIENTS: [
                (*self._client(key), self._chance(0.8), OLD_TIMESTAMP)
                for key in self._most(CLIENT_IDS)
            ],
            tables.DDS_CAMPAIGNS: [
                self._stored_campaign(key) for key in self._most(CAMPAIGN_IDS)
            ],
            tables.DDS_FACT_ADVERTISING: self._facts(CAMPAIGN_IDS, self._ad_measures),
            tables.DDS_FACT_SITE_HEALTH: self._facts(CLIENT_IDS, self._site_measures),
            tables.STG_CLIENTS: self._files(tables.STG_CLIENTS, EXTRACT_DAYS),
            tables.STG_CAMPAIGNS: self._files(
                tables.STG_CAMPAIGNS, [*EXTRACT_DAYS[::2], date(2026, 2, 3)]
            ),
            tables.STG_AD_STATS: self._files(
                tables.STG_AD_STATS, [*FILE_DAYS, date(2025, 12, 30)]
            ),
            tables.STG_SITE_MONITORING: self._files(
                tables.STG_SITE_MONITORING, [*FILE_DAYS, date(2026, 1, 31)]
            ),
            tables.INBOX_FILES: self._uploads(),
            tables.RAW_CLIENTS: [
                (key, self._pick(NAMES), self._day()) for key in range(-3, 40)
            ],
            tables.RAW_ORDERS: [self._order(key) for key in range(-5, 150)],
        }

    def _pick(self, options: Sequence):
        return self._random.choice(options)

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _most(self, options: Sequence, fraction: float = 0.75) -> list:
        return [option for option in options if self._chance(fraction)]

    def _day(self) -> date | None:
        return self._pick([None, *STORED_DAYS[::9]])

    def _client(self, key: str | None) -> tuple:
        website = self._pick(
            [None, "", "Acme", *(f"site-{number}.example" for number in range(25))]
        )
        return (
            key,
            self._pick(NAMES),
            website,
            self._pick(["Retail", "retail", None]),
            self._pick(["A", "B", "", None]),
        )

    def _campaign(self, key: str | None) -> tuple:
        client_id = self._pick([None, "nobody", *["CL_1"] * 10, *CLIENT_IDS])
        return (
            key,
            client_id,
            self._pick(["P", "p", "Q", "R", None]),
            self._pick(["video", "text", None]),
        )

    def _stored_campaign(self, key: str) -> tuple:
        return *self._campaign(key), self._day(), self._chance(0.8), OLD_TIMESTAMP

    def _order(self, key: int) -> tuple:
        amount = self._pick(
            [None, None, *map(Decimal, ("0", "10", "10", "-10", "0.01", "99999999.99"))]
        )
        return (
            key * 1000,
            self._pick([None, *[1] * 20, *range(-5, 45)]),
            amount,
            self._day(),
        )

    def _facts(self, keys: Sequence[str], generate_measures) -> list[tuple]:
        fact_keys = []
        for key in keys:
            months = self._most(range(9, 13), 0.7)
            fact_keys += [
                (day, key) for day in self._most(STORED_DAYS) if day.month in months
            ]
        return [
            (fact_id, *fact_key, *generate_measures(), OLD_TIMESTAMP)
            for fact_id, fact_key in enumerate(fact_keys)
        ]

    def _ad_measures(self) -> tuple:
        cost = self._pick(
            [
                None,
                *map(
                    Decimal,
                    ("0", "-4.05", "0.05", "10.01", "10.01", "12.35", "14", "500.55"),
                ),
            ]
        )
        impressions = self._pick([None, 0, -8, 3, 800, 1600, 2**31 - 1])
        return (
            impressions,
            self._pick([None, 0, -2, 1, 2, 3, 40]),
            cost,
            self._pick([None, 0, 0, -1, 1, 2, 50]),
        )

    def _site_measures(self) -> tuple:
        uptime = self._pick(
            [None, *map(Decimal, ("100", "99.99", "99.98", "0", "-0.01"))]
        )
        load_time = self._pick(
            [None, 0, -201, 200, 201, 60_000, 2**31 - 1, self._random.randrange(900)]
        )
        return load_time, uptime, self._pick([None, 0, 0, 0, -1, 1, 2**31 - 1])

    def _files(self, table: Table, days: Sequence[date]) -> list[tuple]:
        rows = [row for day in days for row in staged(day, *self._records(table, day))]
        rows = [
            (*row[:-1], row[-1] + timedelta(minutes=self._random.randrange(3000)))
            for row in rows
        ]
        rows += self._most(rows, 0.1)
        self._random.shuffle(rows)
        return rows

    def _records(self, table: Table, day: date) -> list[tuple]:
        is_keyed_by_client = table in (tables.STG_CLIENTS, tables.STG_SITE_MONITORING)
        known_ids = CLIENT_IDS if is_keyed_by_client else CAMPAIGN_IDS
        noise_rate = (
            self._pick([0, 0.2]) if table is tables.STG_SITE_MONITORING else 0.1
        )
        keys = self._most([*known_ids, None, "x" * 51]) + self._most(
            [known_ids[1]] * 30 + known_ids, 2 * noise_rate
        )
        self._random.shuffle(keys)
        if table is tables.STG_CLIENTS:
            return [self._sometimes_too_long(self._client(key)) for key in keys]
        if table is tables.STG_CAMPAIGNS:
            return [
                self._sometimes_too_long((*self._campaign(key), self._date_text(day)))
                for key in keys
            ]
        report_date = day - timedelta(1) if day.day == 25 else day
        num_leading_ints = 2 if table is tables.STG_AD_STATS else 1
        return [
            (
                self._date_text(report_date),
                key,
                *(
                    self._number(EDGE_CASE_INTEGERS, INVALID_INTEGERS, noise_rate)
                    for _ in range(num_leading_ints)
                ),
                self._number(EDGE_CASE_DECIMALS, INVALID_DECIMALS, noise_rate),
                self._number(EDGE_CASE_INTEGERS, INVALID_INTEGERS, noise_rate),
            )
            for key in keys
        ]

    def _sometimes_too_long(self, record: tuple) -> tuple:
        return record[0], *(
            "я" * self._pick([50, 101, 256]) if self._chance(0.06) else text
            for text in record[1:]
        )

    def _date_text(self, day: date) -> str | None:
        if self._chance(0.8):
            return str(day)
        return (
            self._pick(INVALID_DATES)
            if self._chance(0.5)
            else str(day - timedelta(self._pick([-2, 1, 3, 44])))
        )

    def _number(
        self,
        edge_cases: Sequence[str],
        invalid: Sequence[str | None],
        noise_rate: float,
    ) -> str | None:
        return (
            self._pick([*edge_cases, *invalid])
            if self._chance(noise_rate)
            else str(self._random.randrange(100))
        )

    def _uploads(self) -> list[tuple]:
        table_by_file = {
            "clients.csv": tables.STG_CLIENTS,
            "campaigns.csv": tables.STG_CAMPAIGNS,
        }
        for day in ("2026-04-01", "2026-04-02", "2026-04-31", "2026-4-1"):
            table_by_file[f"ad_stats_{day}.csv"] = tables.STG_AD_STATS
            table_by_file[f"site_monitoring_{day}.csv"] = tables.STG_SITE_MONITORING
        table_by_file |= dict.fromkeys(
            ("Clients.csv", "clients.csv.tmp", "clients_2026-04-01.csv"),
            tables.STG_CLIENTS,
        )
        folders = [
            "north",
            "North",
            "south east",
            "юг",
            "a+b%20c",
            *(f"office-{number}" for number in range(5)),
        ]
        return [
            (folder, name, self._upload(table_by_file[name]))
            for folder in folders
            for name in self._most(table_by_file, 0.85)
        ]

    def _upload(self, table: Table) -> str:
        column_indices = self._random.sample(
            range(len(table.text_columns)), len(table.text_columns) - self._chance(0.2)
        )
        records = [
            table.text_columns,
            *self._most(
                self._records(table, date(2026, 4, 1)), self._pick([0, 0.3, 0.5])
            ),
        ]
        header, *body = [
            [record[index] for index in column_indices] for record in records
        ]
        body = [record[:-1] if self._chance(0.05) else record for record in body]
        match self._random.randrange(16):
            case 0:
                return self._pick(["", "\ufeff", "\n\r\n"])
            case 1:
                header.append(self._pick([header[0], "extra", ""]))
            case 2:
                body.append([*header, self._pick(["", "more"])])
        buffer = io.StringIO()
        line_ending = self._pick(["\n", "\r\n"])
        writer = csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=self._pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        for record in (header, *body):
            buffer.write(line_ending if self._chance(0.1) else "")
            writer.writerow(record)
        return self._pick(["", "\ufeff"]) + buffer.getvalue().removesuffix(
            self._pick(["", line_ending])
        )
