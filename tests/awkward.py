"""Generate small synthetic input tables covering the edge cases their schemas allow.

Values have low cardinality, so ties, duplicates, zero sums and boundary values are common. The
ledger is skewed (one customer has a third of the rows), with missing months and outlier dates.
"""

import csv
import io
import random
from datetime import timedelta
from decimal import Decimal

from ledger_metrics.functions.periods import as_utc
from ledger_metrics.schema import CORE_COLUMNS, DOMAINS, PLANS

DIRTY_LABELS = (
    None,
    "",
    " ",
    "revenue",
    "Subscription ",
    "Completed ",
    'Pro, "legacy"',
    "Team\nannual",
    "back\\slash",
    "亚太",
    "\U0001f600",
    "～",
    "NA",
)
EDGE_CASE_DATES = (
    "1969-12-31",
    "2019-12-15",
    "2020-01-01",
    "2023-01-01",
    "2023-01-31",
    "2023-02-28",
    "2023-05-01",
    "2023-06-01",
    "2023-12-31",
    "2024-01-30",
    "2024-02-15",
    "2024-02-29",
    "2024-05-15",
    "2024-07-01",
    "2024-10-31",
    "2024-12-31",
    "2025-03-01",
    "2025-04-01",
    "2025-05-20",
)
ONE_MICROSECOND = timedelta(microseconds=1)
TIME_OFFSETS = tuple(
    timedelta(seconds=s) for s in (0, 0, 0, 120, 6 * 3600, 24 * 3600, 168 * 3600)
)
AMOUNTS = (
    "0",
    "0.01",
    "14.50",
    "14.50",
    "14.50",
    "-14.50",
    "42",
    "-75",
    "-75.01",
    "165",
    "999.99",
)

TIMESTAMP_TEXTS = (
    "2024-01-31 23:59:59",
    "2024-01-31T23:59:59.999999",
    "2024-02-29T20:00:00-08:00",
    "2024-03-01 02:00:00.25+05:30",
    "2024-03-10 02:30:00",
    "2025-02-01T00:00:00Z",
    "1500-06-01 00:00:00",
)
BAD_TIMESTAMP_TEXTS = (
    None,
    "",
    "soon",
    "2024-01-05",
    "2023-02-29 10:00:00",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    " 2024-01-05 10:00:00",
    "2024-01-05 10:00:00\n",
    "2024-01-05 10:00:00.1234567",
    "2024-01-05 10:00:00+0530",
    "2024-01-05 10:00:00 UTC",
    "0000-00-00 00:00:00",
)
AMOUNT_TEXTS = (
    "42",
    "-14.5",
    "+18.90",
    "1.005",
    "-1.005",
    "1.500",
    "0",
    "-0.000",
    "-0.004",
    "007",
    "999999999999999.995",
    "0.00499999999999999999999999999999999999999999999",
    "0." + "0" * 60 + "1",
)
BAD_AMOUNT_TEXTS = (
    None,
    "",
    "NaN",
    "1,299.00",
    "1e3",
    " 5",
    "5\n",
    ".5",
    "5.",
    "١٢",
    "1" * 16,
)


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, common_values, rare_values, rare_probability: float = 0.1):
        return self.pick(
            rare_values if self.random.random() < rare_probability else common_values
        )

    def transaction_id(self) -> str:
        prefix = self.mostly(
            ("REV_", "REV_", "RETRY_", "EXP_"), ("", "rev_", "RETRY_X_", " é_")
        )
        return f"{prefix}{self.random.randrange(40):012X}" + self.mostly(
            [""], ["\n", " "], 0.03
        )

    def customer_id(self) -> str:
        number = self.mostly(range(45), [7], 1 / 3)
        return self.mostly([f"CUST_{number:06d}"], ["", "42", "CUST_000007 "], 0.03)

    def later(self, timestamp):
        return (
            timestamp
            + self.pick(TIME_OFFSETS)
            + self.mostly([0], [-1, 1], 0.3) * ONE_MICROSECOND
        )

    def labels(self) -> dict:
        oversampled_values = {
            "transaction_type": ("Subscription",) * 6,
            "category": ("Revenue",) * 16,
            "payment_status": ("Completed", "Completed", "Failed") * 3,
        }
        return {
            name: self.mostly(
                values + oversampled_values.get(name, ()), DIRTY_LABELS + (None,) * 4
            )
            for name, values in DOMAINS.items()
        }

    def transaction(self) -> dict:
        timestamp = self.later(as_utc(self.pick(EDGE_CASE_DATES)))
        early_created_at = timestamp - timedelta(seconds=1.5)
        return {
            "transaction_id": self.transaction_id(),
            "timestamp": timestamp,
            "customer_id": self.customer_id(),
            "amount": Decimal(self.pick(AMOUNTS)),
            **self.labels(),
            "created_at": self.mostly(
                [self.later(timestamp)], [None, early_created_at]
            ),
            "updated_at": self.mostly([as_utc(self.pick(EDGE_CASE_DATES))], [None]),
        }

    def text_fields(self, error_rate: float) -> dict:
        return {
            "transaction_id": self.mostly(
                [self.transaction_id()], [None, ""], error_rate
            ),
            "timestamp": self.mostly(
                TIMESTAMP_TEXTS, BAD_TIMESTAMP_TEXTS, 3 * error_rate
            ),
            "customer_id": self.mostly(
                [self.customer_id() or " "], [None, ""], error_rate
            ),
            "amount": self.mostly(AMOUNT_TEXTS, BAD_AMOUNT_TEXTS, 3 * error_rate),
            **self.labels(),
        }

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        hot_key_rows = rows[:1] * (len(rows) // 20)
        all_rows = rows + self.random.choices(rows, k=len(rows) // 10) + hot_key_rows
        self.random.shuffle(all_rows)
        return all_rows

    def csv_line(self, values) -> str:
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(
            (value or "").replace("\n", " ") for value in values
        )
        return buffer.getvalue()

    def export(
        self, file_name: str, columns, num_rows: int, error_rate=0.0, extra=()
    ) -> list[dict]:
        header = self.random.sample(columns, len(columns))
        rows = [
            self.text_fields(error_rate) | {"memo": 'a, "b" ' * 600}
            for _ in range(num_rows)
        ]
        lines = [
            self.csv_line(header),
            *(self.csv_line(map(r.get, header)) for r in rows),
            *extra,
        ]
        first_line_no = self.pick([-3, 0, 1, 99_990])
        step = self.pick([1, 3])
        return [
            {
                "file_name": file_name,
                "line_no": first_line_no + step * index,
                "line_text": line,
            }
            for index, line in enumerate(lines)
        ]

    def valuation(self, column: str) -> list[dict]:
        customer_types = DOMAINS["customer_type"] + DIRTY_LABELS
        amounts = [None, *map(Decimal, AMOUNTS)]
        return [
            {"customer_type": self.pick(customer_types), column: self.pick(amounts)}
            for _ in range(40)
        ]


def generate_edge_case_tables(
    seed: int = 0, size: int = 1_200
) -> dict[str, list[dict]]:
    """Return rows for every input table, keyed by name. The ledger has somewhat over `size` rows."""
    generator = _EdgeCaseGenerator(seed)
    ledger = [generator.transaction() for _ in range(size)]
    unique_rows = [
        generator.transaction() | {"transaction_id": f"REV_F{index:011X}"}
        for index in range(size // 5)
    ]
    updates = [
        generator.transaction()
        | {
            "update_id": index,
            "updated_at": as_utc(generator.pick(EDGE_CASE_DATES[-4:])),
            "transaction_id": generator.mostly(
                [generator.pick(ledger + unique_rows)["transaction_id"]],
                ["NEW_1", "NEW_2"],
            ),
        }
        for index in range(size // 8)
    ]
    settlements = [
        {
            "settlement_id": index,
            "transaction_id": generator.mostly(
                [row["transaction_id"]],
                [None, f" {row['transaction_id'].lower()} ", "É"],
                0.3,
            ),
            "settled_on": generator.later(row["timestamp"]).date(),
            "gross_amount": row["amount"],
            "fee_amount": generator.pick([None, Decimal("0.30")]),
        }
        for index, row in enumerate(ledger[: size // 3] + unique_rows[5:])
    ]
    staging = generator.with_repeats(
        [generator.text_fields(0.05) for _ in range(size // 3)]
    )
    return {
        "ledger": generator.with_repeats(ledger) + unique_rows,
        "ledger_staging": [
            row | {"row_id": index, "received_at": as_utc(EDGE_CASE_DATES[-1])}
            for index, row in enumerate(staging)
        ],
        "export_lines": [
            *generator.export("clean.csv", CORE_COLUMNS, 40, extra=["", ""]),
            *generator.export(
                "wide é+%.csv", (*CORE_COLUMNS, "memo", "created_at"), 10
            ),
            *generator.export(
                "no_region.csv", [c for c in CORE_COLUMNS if c != "region"], 10
            ),
            *generator.export(
                "pad.csv", ("transaction_id", "timestamp", " customer_id", "amount"), 5
            ),
            *generator.export(
                "dirty.csv", CORE_COLUMNS, 40, 0.1, extra=["REV_1,2025-05", " ", ","]
            ),
            *generator.export("surplus.csv", CORE_COLUMNS, 3, extra=["," * 10]),
            *generator.export("", CORE_COLUMNS, 0),
        ],
        "ledger_updates": generator.with_repeats(updates),
        "processor_settlements": generator.with_repeats(settlements),
        "customer_acquisition_costs": generator.valuation("customer_acquisition_cost"),
        "customer_lifetime_values": generator.valuation("lifetime_value"),
        "budget_lines": [
            {
                "budget_line_id": index,
                "budget_date": as_utc(
                    generator.pick(EDGE_CASE_DATES + ("2025-06-30",))
                ).date(),
                "amount": generator.pick([None, *map(Decimal, AMOUNTS)]),
                **generator.labels(),
            }
            for index in range(size // 6)
        ],
        "field_domains": [
            {"column_name": name, "allowed_value": value}
            for name, values in {**DOMAINS, "memo": ("x",)}.items()
            for value in (*values[:-1], "NA")
        ],
        "price_scenarios": [
            {
                "scenario": scenario,
                "subscription_plan": plan,
                "price_change_pct": Decimal(
                    generator.pick(["-100", "0", "4.25", "999.99"])
                ),
                "customer_loss_pct": generator.pick(
                    [None, Decimal("-7.11"), Decimal("100")]
                ),
            }
            for scenario, plans in {
                "all": PLANS,
                "some": ("Pro", ""),
                "none": ("Team",),
            }.items()
            for plan in plans
        ],
    }
