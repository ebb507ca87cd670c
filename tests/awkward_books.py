"""Small, randomly generated test tables with far more data quality issues than real data.

They include nulls, ties, extreme values, empty months and deliberately corrupted feed text.
Keys are skewed: one vendor, one invoice and one feed key each hold a third of their table's rows.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from duebook import schema

NAMES = (
    "Acme Trading",
    "ACME  trading.",
    "Acme Trabing",
    "Acme Trabings",
    "Acne Trabings",
    'Quote "Works", Ltd',
    "Back\\slash\nand\r\nbreaks\r",
    " Zürich Öl 𝔸G ",
    " Zürich öl 𝔸G ",
    "Short",
    "Shorts",
    "",
    "--",
)
CATEGORIES = ("IT", "IT", "it ", "Logistics", "Logistics", "")
AMOUNTS = ("0.00", "7.25", "100.00", "100.00", "-100.00", "50000.00", "250000.10")
INVALID_TEXT_BY_TYPE = {
    schema.DATE: (
        "2024-02-30",
        "2024-7-5",
        "0000-01-01",
        "",
        "2024-01-01\n",
        "0001-01-01",
    ),
    schema.AMOUNT: (
        "1e3",
        "1.005",
        "-1.005",
        "9999999999999.995",
        " 1",
        "1.",
        ".5",
        "+1",
        "007",
    ),
    schema.INT: (7.5, "30", "2147483648", "-007", "", " 7", "٣", True, [1]),
    schema.BOOLEAN: ("1", 0, "TRUE", "yes", "", "false", 1.0),
    schema.TEXT: (
        "",
        "PAID",
        " asia",
        "Legacy  ERP",
        "Other ",
        "EMEA\xa0",
        "x" * 201,
        "𝔸" * 30,
    ),
}
MALFORMED_PAYLOADS = (
    None,
    "",
    "[]",
    "null",
    '{"a":',
    '{"a": 1} x',
    "{'a': 1}",
    '[{"a": 1}]',
    "{}{}",
)
FEED_START = datetime(2024, 7, 1)


class _RowFactory:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.vendor_ids = [f"V{i}" for i in range(40)]

    def maybe(self, value):
        return None if self.random.random() < 0.08 else value

    def pick(self, values):
        return self.maybe(self.random.choice(values))

    def skewed(self, values):
        return values[0] if self.random.random() < 1 / 3 else self.random.choice(values)

    def day(self) -> date:
        year = self.random.choice((2020, 2022, 2023, 2023, 2024, 2024))
        month_start = date(year, self.random.choice((1, 2, 3, 6, 7, 12)), 1)
        return month_start + timedelta(self.random.choice((-1, 0, 0, 3, 7, 8, 20)))

    def later(self, base_date: date, *day_offsets: int):
        return self.maybe(base_date + timedelta(self.random.choice(day_offsets)))

    def amount(self):
        lognormal_amount = Decimal(int(self.random.lognormvariate(11, 2))).scaleb(-2)
        return self.pick((lognormal_amount, Decimal(self.random.choice(AMOUNTS))))

    def vendor(self, key: str) -> dict:
        return {
            "vendor_id": key,
            "vendor_name": self.random.choice(NAMES),
            "category": self.pick(CATEGORIES),
            "region": self.pick(schema.REGIONS[:2]),
            "payment_terms_days": self.pick((0, 30, 30, 45)),
            "is_discounting_eligible": self.pick((True, False)),
            "platform": self.pick(schema.PLATFORMS),
        }

    def invoice(self, key: str) -> dict:
        invoice_date = self.day()
        return {
            "invoice_id": key,
            "vendor_id": self.maybe(self.skewed(self.vendor_ids[:34])),
            "platform": self.pick(schema.PLATFORMS[:3]),
            "invoice_date": self.maybe(invoice_date),
            "due_date": self.later(invoice_date, -1, 0, 29, 30, 30, 45, 90),
            "paid_date": self.later(invoice_date, -5, 0, 10, 11, 30, 31, 200),
            "amount_usd": self.amount(),
            "status": self.pick(("Paid", "Paid", *schema.STATUSES)),
            "region": self.pick(schema.REGIONS),
            "invoice_type": self.pick(("PO", "", 'Final, "net" ', "\\N", "null")),
        }

    def approval(self, key: str) -> dict:
        submitted_date = self.day()
        return {
            "process_id": key,
            "region": self.pick(schema.REGIONS),
            "platform": self.pick(schema.PLATFORMS[:2]),
            "submitted_date": self.maybe(submitted_date),
            "approved_date": self.later(submitted_date, -2, 0, 7, 8, 15, 400),
            "days_to_approve": self.pick((-2, 0, 5, 7, 8, 14, 15, 400)),
            "slo_target_days": self.pick((7, 7, 7, 5, 20, 0, -3, 2**31 - 1, -(2**31))),
            "approver_type": self.pick(schema.APPROVERS[:2]),
        }

    def cash_line(self, key: int) -> dict:
        return {
            "cash_line_id": key,
            "region": self.pick(schema.REGIONS),
            "cash_date": self.later(FEED_START.date(), -1, 0, 6, 7),
            "available_usd": self.amount(),
        }

    def budget_line(self, key: int) -> dict:
        return {
            "budget_line_id": key,
            "region": self.pick((*schema.REGIONS, "LATAM")),
            "budget_date": self.later(self.day(), 0, 100),
            "budget_usd": self.amount(),
        }

    def redelivered(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 5) + rows[:1] * 30
        self.random.shuffle(rows)
        return rows

    def feed(self, feed: schema.Feed, make_row, existing_key: str) -> list[dict]:
        keys = ["HOT", existing_key, *(f"N{i}" for i in range(300))]
        records = []
        for record_id in range(300):
            is_dirty = record_id % 60 < 30
            key = (
                self.pick(keys[:1] * 12 + keys[:5])
                if is_dirty
                else self.random.choice(keys[2:])
            )
            row = make_row(key)
            for field in feed.target.supplied if is_dirty or feed.is_json else ():
                if self.random.random() < 0.1:
                    row[field.name] = self.random.choice(
                        INVALID_TEXT_BY_TYPE[field.type]
                    )
            if feed.is_json:
                row = {"payload": self.payload(row)}
            else:
                row["vendor_id"] = (
                    f"N{record_id}" if record_id % 13 == 0 else row["vendor_id"]
                )
                row = {
                    name: None if value is None else str(value)
                    for name, value in row.items()
                }
            received_at = FEED_START + timedelta(hours=record_id)
            metadata = {
                "record_id": record_id,
                "batch_id": record_id // 3,
                "received_at": received_at,
            }
            records.append(metadata | row)
        return self.redelivered(records)

    def payload(self, row: dict) -> str | None:
        if self.random.random() < 0.06:
            return self.random.choice(MALFORMED_PAYLOADS)
        fields = [item for item in row.items() if self.random.random() > 0.08]
        extra_fields = [("slo_met", True), ("note", {"region": "x"}), ("Region", 1)]
        fields += self.random.sample(extra_fields, 1)
        self.random.shuffle(fields)
        return json.dumps(dict(fields), default=str)

    def changes(self, make_row, keys: list[str], count: int) -> list[dict]:
        rows = []
        for change_id in range(count):
            op = self.random.choice("IIIUUUUD")
            row = make_row(self.skewed(keys))
            changed_at = FEED_START + timedelta(hours=84 * self.random.randrange(24))
            changed_at += timedelta(microseconds=self.random.choice((0, 0, 1)))
            if "status" in row:
                statuses = ("Pending",) * 8 + ("Approved", *schema.STATUSES, "PAID", "")
                row["status"] = self.pick(statuses)
                row["invoice_date"] = self.later(changed_at.date(), 0, -10, -11, -500)
            if op == "D":
                row = dict([next(iter(row.items()))])
            received_at = changed_at + timedelta(days=self.random.choice((0, 0, 40)))
            timestamps = {"changed_at": changed_at, "received_at": received_at}
            metadata = {"change_id": change_id, "op": op, **timestamps}
            rows.append(metadata | row)
        return self.redelivered(rows)


def make_edge_case_tables(seed: int) -> dict[schema.Table, list[dict]]:
    factory = _RowFactory(seed)
    invoices = [factory.invoice(f"I{i}") for i in range(900)]
    invoices[1] |= {
        "amount_usd": "9999999999999.99",
        "status": "Paid",
        "vendor_id": "V0",
    }
    for vendor_index, months in enumerate(["345", "3455", "3456", "35", "2345", "456"]):
        recurring_fields = {
            "vendor_id": f"V{vendor_index}",
            "invoice_type": "Recurring",
            "status": "Approved",
        }
        invoices += [
            factory.invoice(f"R{vendor_index}{i}")
            | recurring_fields
            | {"invoice_date": f"2024-0{month}-01"}
            for i, month in enumerate(months)
        ]
    vendors = [factory.vendor(key) for key in factory.vendor_ids]
    vendors[2] = vendors[1] | {"vendor_id": "V2"}
    changed_invoice_ids = [f"I{i}" for i in range(850, 950)]
    return {
        schema.DIM_VENDOR: vendors,
        schema.FACT_INVOICE: invoices,
        schema.FACT_SLO_LOG: [factory.approval(f"P{i}") for i in range(500)],
        schema.BUDGET_LINES: [factory.budget_line(i) for i in range(80)],
        schema.VENDOR_FEED: factory.feed(schema.VENDOR_FEED, factory.vendor, "V1"),
        schema.INVOICE_FEED: factory.feed(schema.INVOICE_FEED, factory.invoice, "I1"),
        schema.SLO_FEED: factory.feed(schema.SLO_FEED, factory.approval, "P1"),
        schema.INVOICE_CHANGES: factory.changes(
            factory.invoice, changed_invoice_ids, 600
        ),
        schema.VENDOR_CHANGES: factory.changes(
            factory.vendor, [*factory.vendor_ids, "V98", "V99"], 150
        ),
        schema.CASH_LINES: [factory.cash_line(i) for i in range(60)],
    }
