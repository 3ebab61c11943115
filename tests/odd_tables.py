"""Small edge-case versions of all input tables.

They contain far more nulls, ties, duplicates and unusual strings than real feeds do.
All data is synthetic, and the CSV and JSON payloads are deliberately corrupted.
Amounts are multiples of 1/8, so floating-point sums and threshold ties are exact.
"""

import json
import random
from datetime import timedelta
from functools import cache

from tests.builders import NAN, day, dates_ending_on, utc_timestamp

BENCHMARKS = [
    "ALL",
    "B1",
    "B2",
    "b2",
    "B2 ",
    "FLAT",
    "YOUNG",
    "SPARSE",
    "Ü",
    "\U0001f4c8",
    "Ａ",
]
TICKERS = [*(f"T{number}" for number in range(12)), "t1", " T1", "NA"]
CLASSES = ["equities", "bonds", "cash", "Equities", " cash", "default", ""]
SECTORS = ["Tech", " tech ", "Food", "Unknown", "All", "", None]
DATES = dates_ending_on(day("2026-01-05"), 560)


@cache
def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    generator = _EdgeCaseTableGenerator(random.Random(seed))
    return {
        "benchmark_master": generator.master(),
        "benchmark_universe": generator.universe(),
        "benchmark_returns": generator.returns(
            "total_return_local", "vendor_batch_id", generator.batch
        ),
        "benchmark_returns_fx": generator.returns(
            "total_return_usd", "load_timestamp", generator.load
        ),
        "benchmark_constituents": generator.constituents(),
        "constituent_fundamentals": generator.fundamentals(),
        "prices_snapshots": generator.prices(),
        "return_files": generator.return_files(),
        "portfolios": generator.portfolios(),
        "holdings": generator.holdings(),
        "broker_imports": generator.broker_imports(),
        "action_events": generator.action_events(),
        "benchmark_target_weights": generator.target_weights(),
        "saa_base_weights": generator.base_weights(),
        "household_documents": generator.household_documents(),
    }


class _EdgeCaseTableGenerator:
    def __init__(self, source: random.Random):
        self.random = source

    def one_of(self, *values):
        return self.random.choice(values)

    def some_of(self, values, at_least: int = 0) -> list:
        return self.random.sample(
            list(values), self.random.randint(at_least, len(values))
        )

    def mostly(self, value, *alternatives, rate: float = 0.15):
        return self.one_of(*alternatives) if self.random.random() < rate else value

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def versions(self) -> list[int]:
        return self.mostly([1], [0], [0, 1], [1, 2], [0, 1, 40])

    def batch(self, trade_date, version: int):
        return f"VB{trade_date + timedelta(version - 1):%Y%m%d}" if version else None

    def load(self, trade_date, version: int):
        return (
            utc_timestamp(f"{trade_date}T23:30:00.000001") + timedelta(version)
            if version
            else None
        )

    def master(self) -> list[dict]:
        names = ['A, "B"', " padded ", "", None, "NA", "two\r\nlines", "\\N", "指数"]
        return [
            {
                "benchmark_id": benchmark,
                "benchmark_name": name,
                "region": self.one_of(*names),
            }
            for benchmark, name in zip([*BENCHMARKS[:-4], "UNUSED"], names)
        ]

    def universe(self) -> list[dict]:
        benchmarks_by_class = {
            "equity": ["ALL", "B1", "B1", "B2", "\U0001f4c8", "Ａ"],
            "frontier FX": ["B2", "b2", "NEVER", None],
            "empty": [None],
            "silent": ["NEVER"],
            "écu": ["FLAT", "YOUNG", "SPARSE", "Ü"],
        }
        entries = [
            (asset_class, benchmark)
            for asset_class, benchmarks in benchmarks_by_class.items()
            for benchmark in benchmarks
        ]
        self.random.shuffle(entries)
        return [
            {
                "entry_id": entry_id,
                "asset_class": asset_class,
                "benchmark_id": benchmark,
                "max_lag_days": self.one_of(0, 2, None),
            }
            for entry_id, (asset_class, benchmark) in enumerate(entries)
        ]

    def returns(self, return_col: str, version: str, format_version) -> list[dict]:
        date_overrides = {
            "YOUNG": DATES[-240:],
            "SPARSE": DATES[:-30:9],
            "B2 ": DATES[-3:],
        }
        rows = []
        for benchmark in BENCHMARKS:
            for trade_date in date_overrides.get(benchmark, DATES):
                for version_number in self.mostly(self.versions(), [], rate=0.01):
                    daily_return = round(self.random.gauss(0, 0.01), 6)
                    daily_return = self.mostly(
                        daily_return, None, NAN, 0.0, 0.3, -0.31, rate=0.03
                    )
                    daily_return = self.mostly(daily_return, -1.0, -2.5, rate=0.001)
                    fx_rate = self.mostly(
                        self.random.uniform(0.9, 1.1), None, NAN, 0.0, -1.0
                    )
                    rows.append(
                        {
                            "benchmark_id": benchmark,
                            "trade_date": trade_date,
                            return_col: 0.0001 if benchmark == "FLAT" else daily_return,
                            "fx_rate_to_usd": fx_rate,
                            version: format_version(trade_date, version_number),
                        }
                    )
        return self.with_copies(rows)

    def constituents(self) -> list[dict]:
        dates = [
            "2024-01-02",
            "2025-03-17",
            "2025-06-30",
            "2025-09-10",
            "2025-09-20",
            "2025-12-01",
        ]
        dates = [day(text) for text in dates]
        rows = [
            {
                "benchmark_id": benchmark,
                "as_of_date": start,
                "next_rebalance_date": self.mostly(end, None, start, *dates, rate=0.3),
                "ticker": ticker,
                "weight": self.mostly(
                    self.random.randint(1, 3) / 8, None, NAN, 0.0, -0.125
                ),
                "sector": self.one_of(*SECTORS),
                "country": self.one_of("US", "NA", "us", None),
            }
            for benchmark in BENCHMARKS[:8]
            for start, end in zip(dates, [*dates[1:], None])
            if self.random.random() < 0.75
            for ticker in self.some_of(TICKERS + BENCHMARKS[:4], at_least=1)
        ]
        return self.with_copies(rows)

    def fundamentals(self) -> list[dict]:
        period_ends = [
            "2023-12-31",
            "2024-06-29",
            "2024-06-30",
            "2025-06-30",
            "2025-09-10",
            "2026-03-31",
        ]
        ratio_cols = ("pe_ratio", "pb_ratio", "dividend_yield", "revenue_growth")
        rows = [
            {
                "ticker": ticker,
                "period_end_date": day(period_end),
                "source": source,
                "sector": self.one_of(*SECTORS),
                "country": self.one_of("US", None),
                **{
                    name: self.one_of(-1.0, 0.0, 0.5, 1.0, 3.0, 8.0, None, NAN)
                    for name in ratio_cols
                },
            }
            for ticker in TICKERS[1:] + ["B1"]
            for period_end in self.some_of(period_ends, at_least=2)
            for source in self.some_of(["a", "B", None], at_least=1)
        ]
        return self.with_copies(rows)

    def prices(self) -> list[dict]:
        date_overrides = {
            "T9": DATES[-20:],
            "T10": DATES[-300:-60:7],
            "T11": DATES[-2:],
        }
        rows = []
        for ticker in [*TICKERS[:-2], "ALL"]:
            price = 64.0
            for trade_date in date_overrides.get(ticker, DATES[-290:]):
                price += (
                    0 if ticker == "T8" else self.one_of(-0.5, -0.125, 0, 0.125, 0.5)
                )
                rows += [
                    {
                        "ticker": ticker,
                        "trade_date": trade_date,
                        "close_price": self.mostly(
                            price + version_number / 8, None, NAN, 0.0
                        ),
                        "adjusted_close": self.mostly(
                            price, None, NAN, -1.0, price * 8, rate=0.02
                        ),
                        "volume": self.one_of(100.0, None, NAN),
                        "fx_rate_to_usd": self.mostly(1.0, None, NAN, 0.0, rate=0.03),
                        "vendor_batch_id": self.batch(trade_date, version_number),
                    }
                    for version_number in self.versions()
                ]
        return self.with_copies(rows)

    def csv(self, header: list[str], records: list[dict]) -> str:
        lines = [",".join(header)]
        for record in records:
            fields = [record.get(name.lower(), '"a, ""b"""') for name in header]
            lines.append(self.mostly(",".join(fields), "", "  ", fields[0], rate=0.1))
        line_ending = self.one_of("\n", "\r\n")
        return (
            self.one_of("", "﻿")
            + line_ending.join(lines)
            + self.one_of("", line_ending)
        )

    def number_text(self) -> str:
        edge_cases = [
            "",
            "NaN",
            "1e999",
            "$12.5",
            '"1,012.50"',
            "1.25%",
            "0x10",
            "1d",
            "Infinity",
            ".",
        ]
        return self.mostly(
            self.one_of("2", " -0.5 ", '"4."', "+.25", "125E-3"), *edge_cases, rate=0.25
        )

    def return_files(self) -> list[dict]:
        def make_record() -> dict:
            malformed_dates = [
                "2025-02-30",
                "2025-1-5",
                "31/12/2025",
                "",
                "2025-12-31T00:00",
            ]
            return {
                "as_of_date": self.mostly(
                    self.one_of("2025-12-31", " 2026-02-02 "), *malformed_dates
                ),
                "benchmark_id": self.one_of("B1", '"B1"', " b2 ", "NEW", ""),
                "daily_return": self.number_text(),
                "return": self.number_text(),
            }

        def make_csv_text() -> str:
            extra_cols = self.some_of(
                ["DAILY_RETURN", "RETURN", "REMARK", "daily_return"], at_least=1
            )
            header = self.some_of(
                ["AS_OF_DATE", "BENCHMARK_ID", *extra_cols], len(extra_cols) + 2
            )
            return self.csv(
                header, [make_record() for _ in range(self.random.randint(0, 9))]
            )

        rows = [
            {
                "file_id": file_id,
                "file_name": "returns.csv",
                "received_at": utc_timestamp(
                    self.one_of("2026-01-15T08:00", "2026-01-31T23:30")
                ),
                "csv_text": self.mostly(make_csv_text(), None, "", "﻿"),
            }
            for file_id in range(40)
        ]
        return self.with_copies(rows)

    def portfolios(self) -> list[dict]:
        def make_class_entries(field: str, *values: float) -> list[dict] | None:
            entries = [
                {
                    "asset_class": asset_class,
                    field: self.mostly(self.one_of(*values), None, NAN),
                }
                for asset_class in self.some_of(CLASSES)
            ]
            return self.mostly(entries, None)

        def make_portfolio(portfolio_id: int) -> dict:
            profile = {
                "risk_tolerance": self.one_of("low", "unknown", None),
                "investment_horizon_years": self.one_of(0, 1, 10, 40, None),
                "objective": self.one_of("学費", "", None),
            }
            scenarios = [
                {
                    "scenario": name,
                    "description": self.one_of("why", None),
                    "shocks": make_class_entries("shock", -0.25, 0.0, 0.125),
                }
                for name in self.some_of(["crash", "Boom", "rates"])
            ]
            action_templates = {
                "rebalance_threshold": self.one_of(0.0, 0.25, None, NAN),
                "max_single_position": self.one_of(0.125, 0.5, None, NAN),
                "monthly_contribution": self.one_of(0.0, 25.0, -10.0, None, NAN),
                "notes": self.one_of(None, [], ["a", None, "", "a"]),
            }
            return {
                "portfolio_id": portfolio_id,
                "user_id": portfolio_id % 7,
                "user_profile": self.mostly(profile, None),
                "goal_amount": self.one_of(100.0, 500.0, 1e4, 0.0, None, NAN),
                "policy_targets": make_class_entries(
                    "target_weight", 0.0, 0.125, 0.25, 0.5, 1.0
                ),
                "expected_returns": make_class_entries(
                    "annual_return", 0.0, 0.07, -0.11, 1e-9, 30.0
                ),
                "stress_tests": self.mostly(scenarios, None),
                "action_templates": self.mostly(action_templates, None),
            }

        return [make_portfolio(portfolio_id) for portfolio_id in range(200)]

    def holdings(self) -> list[dict]:
        return [
            {
                "holding_id": i * 100 - 5000,
                "portfolio_id": self.mostly(
                    self.random.randrange(5, 210), 7, rate=1 / 3
                ),
                "symbol": self.one_of(*TICKERS, *BENCHMARKS[:4], " ", None),
                "quantity": self.mostly(
                    self.one_of(1.0, 2.0, -1.0, 0.5), 0.0, None, NAN
                ),
                "price": self.mostly(self.one_of(8.0, 16.0, 2469.0), None, NAN),
                "asset_class": self.one_of(*CLASSES, None),
                "theme": self.one_of("all", "unassigned", "gold", None),
                "beta": self.one_of(1.25, 0.0, None, NAN),
                "duration": self.one_of(5.5, None, NAN),
                "unit_cost": self.one_of(4.0, 9.5, None, NAN),
            }
            for i in range(1000)
        ]

    def broker_imports(self) -> list[dict]:
        def make_record() -> dict:
            return {
                "symbol": self.one_of("T1", " t2 ", "T3", "7203", ""),
                "quantity": self.number_text(),
                "price": self.number_text(),
                "asset_class": self.one_of("Equities", " bonds", ""),
            }

        def make_payload(payload_format: str) -> str:
            records = [make_record() for _ in range(self.random.randint(0, 6))]
            if payload_format == "csv":
                header = ["Symbol", "QUANTITY", "price", "asset_class", "Note"]
                return self.csv(self.some_of(header, at_least=4), records)
            for record in records:
                record["quantity"] = self.one_of(
                    record["quantity"], 3, -1.5, 1e2, None, True
                )
            elements = [self.mostly(record, None, 1, []) for record in records]
            text = json.dumps(
                {"holdings": elements, "z": 1}, indent=self.one_of(None, 1)
            )
            return self.mostly(
                text, text[:-1], text + " x", f"[{text}]", text.replace('"', "'")
            )

        rows = []
        for import_id in range(120):
            payload_format = self.one_of("csv", "json")
            rows.append(
                {
                    "import_id": import_id,
                    "portfolio_id": self.random.randrange(170, 220),
                    "received_at": utc_timestamp(
                        self.one_of("2025-12-31T23:30", "2026-01-03T10:00")
                    ),
                    "payload_format": self.mostly(
                        payload_format, "CSV", None, rate=0.05
                    ),
                    "payload": self.mostly(
                        make_payload(payload_format), None, "", "<html>", rate=0.1
                    ),
                }
            )
        return self.with_copies(rows)

    def action_events(self) -> list[dict]:
        def make_payload() -> str:
            trade = {
                "asset_class": self.one_of(*CLASSES),
                "direction": self.one_of("Add", "Trim"),
            }
            text = json.dumps(trade)
            return self.mostly(text, None, "{}", text[:-1], text + "}", rate=0.4)

        statuses = [
            "suggested",
            "suggested",
            "accepted",
            "deferred",
            "queued",
            "executed",
            None,
        ]
        rows = [
            {
                "event_id": event_id,
                "action_id": f"action-{self.random.randrange(120)}",
                "user_id": self.random.randrange(7),
                "action_type": self.one_of(
                    "rebalance", "rebalance", "note", "unknown", None
                ),
                "payload": make_payload(),
                "status": self.one_of(*statuses),
                "created_at": utc_timestamp("2025-11-24T23:30")
                + timedelta(hours=self.one_of(0, 0, 1, 144, 168, 169, 336, 1000)),
            }
            for event_id in range(450)
        ]
        return self.with_copies(rows)

    def target_weights(self) -> list[dict]:
        dates = ["2024-06-01", "2025-03-17", "2025-09-15", "2026-01-20"]
        rows = [
            {
                "benchmark_id": benchmark,
                "effective_date": day(effective_date),
                "ticker": ticker,
                "target_weight": self.mostly(
                    self.random.randint(1, 3) / 8, None, NAN, 0.0, -0.125
                ),
            }
            for benchmark in [*BENCHMARKS[:6], "UNUSED"]
            for effective_date in self.some_of(dates, at_least=1)
            for ticker in self.some_of(TICKERS, at_least=1)
        ]
        return self.with_copies(rows)

    def base_weights(self) -> list[dict]:
        asset_classes = ["equity", "frontier FX", "écu", "silent", "Equity "]
        rows = [
            {
                "base_saa_id": base_saa_id,
                "effective_date": day(effective_date),
                "asset_class": asset_class,
                "base_weight": self.mostly(
                    self.random.randint(1, 4) / 8, None, NAN, 0.0
                ),
                "min_weight": self.one_of(None, NAN, -0.25, 0.125, 0.375),
                "max_weight": self.one_of(None, NAN, 0.25, 0.625, 50.0),
            }
            for base_saa_id in ["GLOBAL_MULTI_ASSET", *map(str, range(40))]
            for effective_date in self.some_of(
                ["2024-01-01", "2025-12-31", "2026-01-01"], at_least=1
            )
            for asset_class in self.some_of(asset_classes, at_least=1)
        ]
        return self.with_copies(rows)

    def household_documents(self) -> list[dict]:
        def maybe_corrupt(value):
            return self.mostly(
                value, None, "2", True, [], {"x": 1}, json.dumps(value), 4, rate=0.1
            )

        def make_object(**fields) -> dict:
            names = self.some_of(fields, at_least=max(len(fields) - 1, 0))
            return maybe_corrupt({name: maybe_corrupt(fields[name]) for name in names})

        def make_class_map(*values: float) -> dict:
            return make_object(
                **{
                    asset_class: self.one_of(*values)
                    for asset_class in self.some_of(CLASSES)
                }
            )

        def make_holding() -> dict:
            return make_object(
                symbol=self.one_of(*TICKERS, "指数"),
                quantity=self.one_of(1, 2.0, -1, 0.5),
                price=self.one_of(8, 16.0, 2469.0),
                asset_class=self.one_of(*CLASSES),
                beta=1.25,
                Price=3,
            )

        def make_document() -> str:
            scenarios = {
                name: make_object(
                    description="why", shocks=make_class_map(-0.25, 0, 0.125)
                )
                for name in self.some_of(["crash", "Boom", 'a "b".c'])
            }
            sections = make_object(
                user_profile=make_object(
                    risk_tolerance="low", investment_horizon_years=10
                ),
                portfolio=make_object(
                    holdings=[make_holding() for _ in range(self.random.randint(0, 9))]
                ),
                policy_targets=make_class_map(0, 0.125, 0.5, 1),
                expected_returns=make_class_map(0.07, -0.11, 1e-9),
                stress_tests=make_object(**scenarios),
                action_templates=make_object(
                    rebalance_threshold=self.one_of(0, 0.25, 2),
                    max_single_position=0.5,
                    monthly_contribution=25,
                    notes=[maybe_corrupt("a"), maybe_corrupt("é")],
                ),
                other={"portfolio": {"holdings": [{}]}},
            )
            json_options = {
                "indent": self.one_of(None, 1),
                "ensure_ascii": self.one_of(True, False),
            }
            text = json.dumps(sections, **json_options)
            malformed_texts = (
                None,
                "",
                "<html>",
                text[:-1],
                text + " x",
                f"[{text}]",
                text.replace('"', "'"),
            )
            return self.mostly(text, *malformed_texts)

        return [
            {
                "portfolio_id": portfolio_id,
                "user_id": portfolio_id % 7,
                "document": make_document(),
            }
            for portfolio_id in range(-3, 300)
        ]
