"""Generate small random input tables with a high rate of edge cases.

All data is synthetic, including the people and the deliberately malformed JSON.
Values are drawn from small pools to produce key collisions, offsetting quantities and tied amounts.
"""

import json
from random import Random

from tests.support.tables import (
    make_order_detail,
    make_order_page,
    pos_order,
    make_sheet_rows,
    staged_line,
    make_store_records,
)
from tests.support.xlsx import sheet_rows_to_workbooks
from tillbook.operators.orders import LINE_AMOUNT_TYPES, ORDER_AMOUNT_TYPES

STORES = ["TOKOVA NORTH", "Tokova São", "KIOSK TOKOVA", "TOKOVA ANNEX", "TOKOVA PILOT"]
EDGE_CASE_STORES = [
    None,
    "",
    " TOKOVA NORTH",
    "tokova north  ",
    "TOKOVA SÃO",
    "TOKOVA BARE",
    "DEPOT",
]
SKUS = ["A", "B", "kx-07", "007", "CRÈME", "2000000000017"]
EDGE_CASE_SKUS = [None, "", "  ", " A", "a ", "A\t", "7", "crème", "GONE"]
DAYS = ["2023-12-31", "2024-01-01", "2024-02-29", "2024-03-09", "2024-03-10"]
EXTREME_DATES = ["0001-01-01", "1582-10-10", "2124-03-10", "2124-02-29", "9999-12-31"]
EDGE_CASE_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-3-1",
    "0000-01-01",
    "01/03/2024",
    "2024-03-01x",
    "2024",
]
QUANTITIES = [1, 1, 2, 3, 7, -1, 0, "0.5", "2.7", "-0.4", "0.333333"]
AMOUNTS = [
    0,
    100,
    "0.005",
    "0.015",
    "1.005",
    "33.333333",
    "-20.5",
    "500.25",
    "98765432.123456",
]
NUMBERS = ["1", "2", "0", "-3", "2.5", "0.3333335", "007", "12500"]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "1e3",
    "1,5",
    ".5",
    "5.",
    "+1",
    "1234567890123",
    "٣",
    "\xa04\t",
    "1\n2",
]
CLOCK_TIMES = "0:00 01:00 8:30 08:45 08:46 09:01 9:31 10:00 11:59 12:00 15:00 18:29 18:30 20:00 21:00"
EDGE_CASE_CLOCK_TIMES = [
    None,
    "",
    "99:99",
    " 99:99",
    "24:00",
    "8:5",
    "08:30:00",
    "late",
    " 23:59\t",
]
EDGE_CASE_JSON_VALUES = [None, "", "n/a", "12", "1,5", " 1", True, [], {"a": 1}]
EDGE_CASE_AMOUNTS = [*EDGE_CASE_JSON_VALUES, 1e13, 999.995, 0.1234565]


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Return generated rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    sheet_rows = generator.sheets()
    corrupt_workbooks = [
        ("cut.xlsx", "purchase", "boss", b"PK\x03\x04"),
        ("nil.xlsx", "product", None, b""),
    ]
    return {
        "master_records": _make_master_records(),
        "products": generator.products(),
        "order_lines": [
            generator.staged_line(line_id)
            for line_id in generator.sample(range(1, 900), 500)
        ],
        "pos_responses": [
            generator.response(response_id) for response_id in range(150)
        ],
        "stock_ledger": [generator.movement() for _ in range(120)],
        "cost_layers": [
            generator.layer(layer_id) for layer_id in generator.sample(range(999), 90)
        ],
        "fx_rates": [generator.fx_rate(rate_id) for rate_id in range(20)],
        "document_heads": generator.document_heads(),
        "transfer_lines": [
            generator.transfer_line(line_id) for line_id in range(5, 90)
        ],
        "sheet_rows": sheet_rows,
        "workbooks": sheet_rows_to_workbooks(sheet_rows) + corrupt_workbooks,
        "attendance_rows": [generator.attendance() for _ in range(700)] * 2,
    }


def _make_master_records() -> list[tuple]:
    store_records = [
        row
        for index, name in enumerate(STORES)
        for row in make_store_records(index + 2, name)
    ]
    policies = [
        "office",
        "office_warehouse",
        "finance",
        "depot",
        "retail_warehouse",
        "store",
        None,
    ]
    return [
        *(row for row in store_records if row[0] != 602),
        *make_store_records(7, "tokova north "),
        (1, "branch", "HEAD OFFICE"),
        (8, "branch", "TOKOVA BARE"),
        (9, "branch", "DEPOT"),
        (10, "branch", None),
        (11, "location", "BACK", "001 ", 2),
        (12, "location", "shop ", "002", 9),
        (13, "location", None, None, 3),
        (14, "location", "SHOP", "001", None),
        (15, "customer", None, "2.0"),
        (16, "customer", "PADDED", " 003 "),
        (17, "customer_location", None, None, 16),
        (18, "customer", "NO ADDRESS", "8"),
        (19, "customer", "HUGE", "9" * 30),
        (20, "user", "boss", None, 1),
        (21, "user", "Clerk ", None, 7),
        (22, "user", "CLERK", None, 1),
        (23, "user", "erpadmin", None, None),
        (30, "supplier", "Ateliê Trading "),
        (31, "supplier", "ATELIÊ TRADING"),
        (32, "supplier", "100% COTTON"),
        (33, "supplier", None),
        (34, "supplier", ""),
        (40, "product_group", None),
        (41, "product_group", "Snack Local "),
        (42, "product_group", "TOY LOCAL"),
        (43, "product_group", "TOY_100%"),
        (50, "product_type", "GOODS"),
        (60, "product_family", "FAMILY"),
        (61, "product_family", None),
        *(
            (70 + n, "organisation", f"ORG {n}", policy)
            for n, policy in enumerate(policies)
        ),
        (80, "organisation", "ORG 5", "office"),
        (999, "location", "SECOND SHOP", "001", 2),
    ]


class _EdgeCaseGenerator(Random):
    def mostly(
        self, common_values: list, edge_cases: list, edge_case_rate: float = 0.15
    ):
        return self.choice(
            edge_cases if self.random() < edge_case_rate else common_values
        )

    def moment(self) -> str:
        times = ["00:00:00", "00:30:00", "10:59:59", "23:59:59"]
        return f"{self.mostly(DAYS, EXTREME_DATES, 0.05)}T{self.choice(times)}"

    def stock_key(self) -> tuple[int, int]:
        return 77468 + self.randrange(7), self.mostly(
            [201, 301, 401], [11, 12, 13, 999, 5], 0.3
        )

    def products(self) -> list[tuple]:
        names = ["Bun", "crème 100%", "no_2", "NO-2", None, "", 'a "b", c']
        return [
            (
                77468 + index,
                sku,
                self.choice(names),
                self.choice([50, None, -1]),
                self.choice([40, 41, 42, None, -1, 50]),
                self.choice(["60", " 060 ", "61", "60.0", "", None, "41"]),
                self.mostly([True], [False, None]),
                self.choice(["erpadmin", "Import ", " purchase", None]),
            )
            for index, sku in enumerate(
                [*SKUS, "a  ", None, "", "KX-1234567890", "12345678901  "]
            )
        ]

    def staged_line(self, line_id: int) -> dict:
        return staged_line(
            line_id,
            order_id=f"{self.choice('oO')}{self.randrange(90)}",
            order_detail_id=self.choice([None, "", "d1", "D1"]),
            order_date=self.moment(),
            created_at=self.choice(DAYS),
            outlet_name=self.mostly(STORES, EDGE_CASE_STORES),
            customer_id=self.choice([None, "", "c1", "c2", "C2"]),
            sku=self.mostly(SKUS, EDGE_CASE_SKUS),
            product_id=self.mostly(["pos-1"], [None, "", "POS-1", "é"]),
            quantity=self.choice(QUANTITIES),
            base_price=self.mostly([111], [1, 0, "1.000001", -5]),
            subtotal_header=self.choice(AMOUNTS),
            subtotal_detail=self.choice(AMOUNTS),
            tax_amount=self.mostly([0], AMOUNTS, 0.4),
            amount_point=self.mostly([None, 0], ["0.5", "1", "0.005", "-3"], 0.4),
            amount_voucher=self.mostly([None, 0], ["0.5", "2"]),
            is_sync=self.mostly([None], [True, False], 0.3),
        )

    def spoiled(self, record: dict, corruption_rate: float) -> dict:
        """Return the record, randomly corrupted in place with a missing key or an invalid value."""
        if self.random() < corruption_rate:
            key = self.choice(list(record))
            is_amount = key in ORDER_AMOUNT_TYPES | LINE_AMOUNT_TYPES
            record[key] = self.choice(
                EDGE_CASE_AMOUNTS if is_amount else EDGE_CASE_JSON_VALUES
            )
            if self.random() < 0.3:
                del record[key]
        return record

    def order(self, day: str):
        edge_case_times = [
            None,
            5,
            f"{day} 10:00:00",
            f"{day}T24:00:00",
            f"{day}T10:00:00Z",
            self.moment(),
        ]
        details = [
            make_order_detail(
                order_detail_id=self.choice(["d1", 17, None]),
                sku=self.mostly(SKUS, EDGE_CASE_SKUS),
                product_name=self.mostly(["é" * 510], ["x" * 511], 0.03),
                quantity=self.choice([1, 2, "3", 0.5, -1]),
                base_price=self.choice([111, 111, 1, 1.0000004, "5"]),
                discount_percentage=self.choice([None, 12.345]),
            )
            for _ in range(self.mostly([1, 2, 3], [0], 0.05))
        ]
        payments = [
            {
                "gateway": self.choice(["points", "voucher", "Points", "cash", None]),
                "amount": self.mostly([100, 0.5, "7", -1], EDGE_CASE_AMOUNTS),
            }
            for _ in range(self.randrange(4))
        ]
        order = pos_order(
            self.mostly([f"n{self.randrange(200)}"], ["o1", "", None, 42, "N1 "]),
            order_date=self.mostly([self.moment()], edge_case_times, 0.08),
            modified_at=self.mostly(
                [f"{day}T00:00:00", f"{day}T23:59:59.9999999"], edge_case_times, 0.08
            ),
            outlet_name=self.mostly(STORES, EDGE_CASE_STORES),
            customer_id=self.choice(["", None, "c1", False]),
            customer_phone_number=self.mostly(["0" * 50, None], ["0" * 51], 0.03),
            order_details=[
                self.mostly([self.spoiled(d, 0.1)], [None, 3], 0.02) for d in details
            ],
            transactions=self.mostly([payments], [None, "points", [None, 1]]),
        )
        return self.mostly([self.spoiled(order, 0.25)], [None, 7, "order", []], 0.04)

    def answered_item(self):
        item = {
            "sku": self.mostly(SKUS, EDGE_CASE_SKUS),
            "product_id": self.choice(["p1", None, 5]),
            "promotion_id": self.choice(["m1", None]),
            "promotion_title": "0311-A",
            "error_message": self.choice([None, None, "", "refused"]),
            "is_active": self.choice([True, False, "true", 1]),
            "is_success": self.choice([True, False, None]),
        }
        return self.mostly([self.spoiled(item, 0.2)], [None, 1], 0.05)

    def response(self, response_id: int) -> dict:
        day = self.choice([*DAYS, "2024-03-11"])
        feed_endpoints = ["create_products", "update_products", "create_promotions"]
        endpoint = self.mostly(
            ["orders", "orders", "orders", *feed_endpoints], ["Orders"], 0.02
        )
        if endpoint in feed_endpoints:
            items = [self.answered_item() for _ in range(self.randrange(5))]
            payload = {
                "promotions" if endpoint == "create_promotions" else "products": items,
                "status": self.mostly([True], [False, "true", None], 0.3),
                "error_message": self.mostly([None], ["", "stopped"]),
            }
        else:
            orders = [self.order(day) for _ in range(self.randrange(9))]
            payload = {
                "orders": orders,
                "has_next_item": self.mostly([True], [False, "true"], 0.3),
            }
        body = json.dumps(self.spoiled(payload, 0.12), indent=self.choice([None, 1]))
        malformed_bodies = [
            None,
            "",
            body[:-1],
            body + "x",
            body + body,
            f"[{body}]",
            "null",
            f"{body}]",
        ]
        return make_order_page(
            response_id,
            [],
            endpoint=endpoint,
            fetch_id=self.mostly(list(range(12)), [None]),
            page_no=self.mostly([0, 0, 1, 1, 2, 3], [None, -1, 2**31 - 1]),
            request_day=self.mostly([day], [None], 0.03),
            http_status=self.mostly([200], [503], 0.05),
            body=self.mostly([body, f" {body}\n"], malformed_bodies, 0.12),
        )

    def movement(self) -> tuple:
        quantities = (self.mostly(QUANTITIES, [None], 0.3) for _ in range(2))
        return (
            *self.stock_key(),
            self.moment(),
            *quantities,
            self.mostly(AMOUNTS, [None]),
        )

    def layer(self, layer_id: int) -> tuple:
        qty = self.mostly(QUANTITIES, [None, "-2.5", 20])
        return (
            layer_id,
            *self.stock_key(),
            self.moment(),
            qty,
            self.mostly(AMOUNTS, [None]),
        )

    def fx_rate(self, rate_id: int) -> tuple:
        currency = self.mostly(["USD", "usd ", "EUR"], ["IDR", "", None, " USD"], 0.3)
        rate = self.mostly([15000, "0.123457", "16000.5"], [None, 0], 0.3)
        return rate_id, currency, self.mostly(DAYS[1:], [None]), rate

    def document_heads(self) -> list[tuple]:
        doc_numbers_by_kind = {
            "transfer": [f"TRPT2403{n:07d}" for n in range(1, 16)]
            + ["TRPT24030000099-R"],
            "delivery_order": [f"TRDO2401{n:07d}" for n in range(1, 9)]
            + ["trdo24019", "TRDO2402"],
            "goods_delivery": [f"TR202402{n}" for n in range(8, 30)]
            + ["TRGDV24039998"],
            "sales_order": ["TRSO2403109999", "TRSO2403091\n", "TRSO240101" + "1" * 13],
            "purchase_order": ["TRPO2402" + "9" * 12, "TRPO24031"],
        }
        all_doc_numbers = [
            doc_no
            for doc_numbers in doc_numbers_by_kind.values()
            for doc_no in doc_numbers
        ]
        doc_types = [
            "Sales Delivery",
            "transfer request ",
            "SALES DELIVERY",
            " Transfer Request",
            None,
        ]
        return [
            (
                doc_no,
                kind,
                self.choice(DAYS),
                self.choice([2, 3, 4, 7, 9]),
                self.choice([2, 3, 4, 10, 99, None]),
                self.choice(doc_types),
                self.mostly(all_doc_numbers, [None, None, "", "LOST", doc_no], 0.3),
                self.choice([3, 3, 3, 2, 5, None]),
            )
            for kind, doc_numbers in doc_numbers_by_kind.items()
            for doc_no in doc_numbers
        ]

    def transfer_line(self, line_id: int) -> tuple:
        doc_no = f"TRPT2403{self.randrange(17):07d}"
        notes = self.choice([None, "", 'a, "b"\nc'])
        return (
            line_id,
            doc_no,
            self.stock_key()[0],
            self.mostly(QUANTITIES, [None]),
            notes,
        )

    def attendance(self) -> dict:
        time_columns = ("schedule_in", "schedule_out", "check_in", "check_out")
        edge_case_positions = [" Manager\xa0", "ASM", "staff toko", None, ""]
        return {
            "employee_id": self.mostly(["E1", "E2", "e2"], [None, ""]),
            "full_name": self.mostly(["Ana", "Bo"], [None, "\t", " Ana\N{EM SPACE}"]),
            "organisation": self.mostly(
                [f"ORG {n}" for n in range(7)], [None, "org 1", "ORG 1 "]
            ),
            "job_position": self.mostly(
                ["Clerk", "Assistant Manager"], edge_case_positions
            ),
            "work_date": self.mostly(
                [*DAYS, " 2024-03-08 00:00:00"], EDGE_CASE_DATES, 0.08
            ),
            "shift": self.mostly(["Regular", "OFFICE", "dayoff"], [None, "Night"]),
            **{
                column: self.mostly(CLOCK_TIMES.split(), EDGE_CASE_CLOCK_TIMES)
                for column in time_columns
            },
        }

    def sheets(self) -> list[tuple]:
        kinds = [
            "purchase",
            "transfer",
            "promotion",
            "product",
            "pos_create",
            "pos_update",
        ]
        rows = []
        for index in range(260):
            kind = self.mostly(kinds, ["supplier"], 0.05)
            lines = [
                self.sheet_line(kind, sku)
                for sku in self.sample(SKUS, self.randrange(5))
            ]
            submitted_by = self.mostly(
                ["boss", "BOSS "], ["clerk", "erpadmin", "supervisor", None], 0.25
            )
            file_name = f"{self.choice(['a', 'Z', 'é', 'Ａ', '😀'])}-{index}.xlsx"
            sheet_rows = make_sheet_rows(
                file_name, kind, self.sheet_header(kind), lines, submitted_by
            )
            rows += [row for row in sheet_rows if self.random() > 0.02]
        transfer_header = [DAYS[0], STORES[0], STORES[1], "shop", "shop"]
        lines = [
            [self.choice(SKUS), None, self.choice(NUMBERS), "5"] for _ in range(601)
        ]
        rows += make_sheet_rows("long.xlsx", "transfer", transfer_header, lines)
        promotion_header = ["Sale", None, DAYS[2], STORES[0], None, None, None]
        return rows + make_sheet_rows(
            "wide.xlsx", "promotion", promotion_header, lines[:201]
        )

    def sheet_header(self, kind: str) -> list:
        day = self.mostly([*DAYS, f"\t{DAYS[2]} 00:00:00"], EDGE_CASE_DATES, 0.08)
        branches = [self.mostly(STORES, EDGE_CASE_STORES, 0.1) for _ in range(3)]
        if kind == "purchase":
            supplier = self.mostly(
                ["ateliê trading", " 100% Cotton"], [None, "ATELIE"], 0.08
            )
            vat = self.mostly(["11", None, "2.555555"], EDGE_CASE_NUMBERS, 0.08)
            currency = self.choice(["idr", " usd", "USD", "EUR", "XXX", None])
            return [day, supplier, branches[0], vat, currency]
        if kind == "transfer":
            return [
                day,
                *branches[:2],
                *(self.mostly(["Shop"], ["back", None]) for _ in range(2)),
            ]
        if kind == "promotion":
            time_ranges = [
                "0:00-10:59",
                "0:30 - 0:30, 0:00-1:00,23:59-23:59",
                "x,1-2-3",
                "11:00-9:00,-",
            ]
            return [
                self.choice(["Sale", None]),
                self.choice(['two\n"lines"', " "]),
                self.choice(
                    [day, f",{day}, {self.choice(DAYS)}", f"{DAYS[0]},9999-12-31,x"]
                ),
                self.mostly([" ,".join(filter(None, branches))], [None, ","]),
                self.choice([None, None, " ", " t-1 "]),
                self.mostly(
                    [None, "Senin, MINGGU,senin", "kamis,"], ["Monday", "senin kamis"]
                ),
                self.choice([None, None, *time_ranges]),
            ]
        return []

    def sheet_line(self, kind: str, sku: str) -> list:
        if kind in ("product", "pos_create", "pos_update"):
            sku = self.mostly(
                [f"{self.choice('nN')}ew-{self.randrange(60)}"], [sku], 0.05
            )
        sku = self.mostly([sku], EDGE_CASE_SKUS, 0.06)
        product_name = self.mostly(["Bun", ' crème "x" '], [None, "\xa0"])
        numbers = [self.mostly(NUMBERS, EDGE_CASE_NUMBERS, 0.06) for _ in range(2)]
        if kind == "supplier":
            supplier_names = [
                "ateliê trading",
                "New Co",
                "new  co",
                "NEW CO\t",
                "é",
                None,
            ]
            cells = [self.choice(supplier_names), "x"]
        elif kind in ("purchase", "transfer", "promotion"):
            cells = [sku, product_name, *numbers]
        else:
            group = self.mostly(
                ["local", "y local", "_100%", None], ["%", "snack"], 0.05
            )
            cells = [
                sku,
                product_name,
                self.mostly(numbers, [None]),
                group,
                self.choice(["Till / a", " "]),
            ]
        return self.mostly([cells], [[], [None, " "], cells[:1]], 0.04)
