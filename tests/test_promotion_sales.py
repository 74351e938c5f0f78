from tests.support.compare import values
from tests.support.tables import make_sheet_rows, staged_line
from tillbook.queries.feeds import promotion_sales

# Sales on Monday, January 1 and Tuesday, January 2. Quantities are powers of two, so each sum
# uniquely identifies which sales were counted.
SALES_BY_TIMESTAMP = {
    "2024-01-01T00:00:00": 1,
    "2024-01-01T09:59:59": 2,
    "2024-01-01T10:00:00": 4,
    "2024-01-01T11:00:59": 8,
    "2024-01-01T23:59:59": 16,
    "2024-01-02T10:30:00": 32,
}
BOTH_DAYS = "2024-01-01,2024-01-02"

# Campaign dates, weekdays and hours, then the expected quantity sold.
CAMPAIGN_CASES = {
    "one whole day": ("2024-01-01", None, None, 31),
    "weekdays mean nothing without hours": (BOTH_DAYS, "selasa", None, 63),
    "dates that run backwards": ("2024-01-03,2023-12-31", None, None, 0),
    "both end minutes count": (BOTH_DAYS, None, "10:00-11:00", 44),
    "hours on listed weekdays": ("2020-01-01,9999-12-31", "selasa", "10:00-11:00", 32),
    "overlapping hours": (
        BOTH_DAYS,
        "senin",
        "9:00-10:00,9:00-10:00,9:30-11:00,10:00-10:00",
        14,
    ),
    "adjoining hours": (BOTH_DAYS, None, "0:00-9:59,10:00-23:59", 63),
    "unusable hours": (BOTH_DAYS, None, "11:00-9:00,dawn-dusk", 0),
}


def test_counts_each_sale_once_within_campaign_dates_and_hours(
    spark, make_tables, as_on_a_cluster
):
    sheet_rows = []
    for name, (dates, weekdays, hours, _) in CAMPAIGN_CASES.items():
        header = [
            "Sale",
            None,
            dates,
            "tokova north, TOKOVA NORTH",
            None,
            weekdays,
            hours,
        ]
        sheet_rows += make_sheet_rows(name, "promotion", header, [["a"]])
    lines = [
        staged_line(qty, order_date=ts, quantity=qty)
        for ts, qty in SALES_BY_TIMESTAMP.items()
    ]
    tables = make_tables(sheet_rows=sheet_rows, order_lines=lines)
    qty_by_campaign = dict(
        values(promotion_sales(spark, tables.folder), "file_name", "qty")
    )
    assert qty_by_campaign == {name: case[-1] for name, case in CAMPAIGN_CASES.items()}
