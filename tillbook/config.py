"""Business configuration. Jobs take these as arguments; defaults are the chain's current values."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import time
from decimal import Decimal
from types import MappingProxyType

HOME_CURRENCY = "IDR"
HEAD_OFFICE_BRANCH_ID = 1

# Sentinel the accounting system stores in place of a null foreign key.
NO_ID = -1

# Unit cost booked when stock is insufficient for a line. Accountants search for this exact value.
FALLBACK_COST = Decimal("999.12")

# Users outside the head office who are allowed to add products.
PRODUCT_ADMINS = ("erpadmin", "supervisor")


@dataclass(frozen=True)
class Chain:
    """The branches whose name contains ``name``, and the stores excluded from posting.

    ``booked_under`` maps a store to the store whose accounts its sales are posted to.
    """

    name: str = "TOKOVA"
    skipped_stores: tuple[str, ...] = ("TOKOVA PILOT", "TOKOVA ANNEX")
    booked_under: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class PostingRules:
    """Settings for converting sales into accounting documents."""

    chain: Chain = field(default_factory=Chain)
    vat_pct: Decimal = Decimal(11)
    fallback_cost: Decimal = FALLBACK_COST
    user: str = "pos-sync"


@dataclass(frozen=True)
class CatalogRules:
    """Rules that separate the chain's products from sister companies' in the shared master data."""

    creators: tuple[str, ...] = ("erpadmin", "import", "purchase")
    first_product_id: int = 77471
    longest_foreign_sku: int = 11


@dataclass(frozen=True)
class PayPolicy:
    """Working hours and pay amounts for a staff group. Defaults apply to office staff.

    ``late_deductions`` apply when more than 15, 30 and 60 minutes late. A weekend day pays
    ``weekend_flat_pay`` if set, otherwise the time worked after that day's closing time if set,
    otherwise the whole shift.
    """

    start: time = time(8, 30)
    overtime_from: time = time(18, 30)
    meal_from: time = time(20, 0)
    meal_amount: int = 15_000
    late_deductions: tuple[int, int, int] = (25_000, 35_000, 50_000)
    weekend_flat_pay: int | None = None
    saturday_closing: time | None = None
    sunday_closing: time | None = None
    saturday_cap: int | None = None


PAY_POLICIES: Mapping[str, PayPolicy] = MappingProxyType(
    {
        "office": PayPolicy(),
        "office_warehouse": PayPolicy(
            start=time(9, 30),
            overtime_from=time(20, 0),
            meal_from=time(21, 0),
            meal_amount=17_000,
        ),
        "finance": PayPolicy(weekend_flat_pay=250_000),
        "depot": PayPolicy(
            start=time(10, 0),
            overtime_from=time(20, 0),
            meal_amount=0,
            late_deductions=(15_000, 25_000, 40_000),
            saturday_closing=time(15, 0),
            sunday_closing=time(18, 0),
            saturday_cap=60_000,
        ),
        "retail_warehouse": PayPolicy(meal_amount=17_000),
    }
)

# Overtime-exempt job titles under the legacy schedule-based rules and under the current rules.
SCHEDULE_EXEMPT_POSITIONS = (
    "direktur",
    "manager",
    "marketing manager",
    "sales marketing",
    "e-commerce operation",
    "e-commerce specialist",
)
EXEMPT_POSITIONS = (
    *SCHEDULE_EXEMPT_POSITIONS,
    "asm",
    "graphic design",
    "host live streaming",
    "staff toko",
)
