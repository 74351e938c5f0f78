"""Test FIFO costing against worked examples and iterative reference implementations."""

from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from tests.support.compare import values
from tests.support.tables import make_df
from tillbook.config import FALLBACK_COST
from tillbook.operators import fifo
from tillbook.operators.ordering import HOT_GROUP_ROWS_CONFIG_KEY

SALES_SCHEMA = (
    "product_id bigint, location_id bigint, sales_date date, pos_product_id string, "
    "qty decimal(38,6)"
)

# (cost layers as quantity@cost, oldest first; demand; sale unit cost; transfer unit cost)
FIFO_CASES = [
    ("", 3, "999.12", "999.12"),
    ("10@1000", 3, "1000", "1000"),
    ("7@1000 10@2000", 10, "1300", "1300"),
    ("7@1000 3@2000", 10, "1300", "1300"),
    ("7@1000 2@2000", 10, "999.12", "999.12"),
    ("0@500 5@800", 5, "800", "800"),
    ("5@800", -1, "800", "800"),
    ("2.2@100 5@200", "2.7", "100", "100"),
    ("1.5@100 5@200", 4, "162.5", "175"),
]


def round_to_six_places(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.000001"), ROUND_HALF_UP)


@pytest.fixture(params=["windows", "hot groups split"])
def random_stock(request, spark, set_conf):
    """Return random cost layers and sales, oldest first, skewed so product 0 has about a third."""
    if request.param != "windows":
        request.getfixturevalue("as_on_a_cluster")
        set_conf({HOT_GROUP_ROWS_CONFIG_KEY: "60"})
    rng = Random(3)
    quantities = [Decimal(text) for text in "1 2 3 7 0 0.5 2.7 -1 -2.5 -0.3 15".split()]
    costs = [None, 7, 50]

    def sample_day_product_pairs(count: int) -> list[tuple]:
        products = (
            0 if rng.random() < 0.33 else rng.randrange(1, 25) for _ in range(count)
        )
        return sorted(
            (f"2024-01-0{rng.randint(1, 9)}", product) for product in products
        )

    layers = [
        (layer_id, product, 1, day, rng.choice(quantities + [None]), rng.choice(costs))
        for layer_id, (day, product) in enumerate(sample_day_product_pairs(150))
    ]
    sales = [
        (
            product,
            1,
            day,
            f"{seq_no:03d}",
            rng.choice(quantities) * rng.choice([1, 1, 9]),
        )
        for seq_no, (day, product) in enumerate(sample_day_product_pairs(300))
    ]
    return layers, sales


@pytest.mark.parametrize(
    ("cost_of", "column"), [(fifo.fifo_unit_cost, 2), (fifo.fifo_transfer_cost, 3)]
)
def test_fifo_cost_matches_worked_examples(spark, cost_of, column):
    layers = [
        (100 * product - day, product, 1, f"2024-01-0{day}", *layer.split("@"))
        for product, case in enumerate(FIFO_CASES)
        for day, layer in enumerate(case[0].split(), start=1)
    ]
    sales = [
        (product, 1, "2024-01-01", "", case[1])
        for product, case in enumerate(FIFO_CASES)
    ]
    costed_df = cost_of(
        make_df(spark, SALES_SCHEMA, sales), make_df(spark, "cost_layers", layers)
    )
    assert values(costed_df, "product_id", "qty", "unit_cost", "cost_is_fallback") == [
        (product, Decimal(case[1]), Decimal(case[column]), case[column] == "999.12")
        for product, case in enumerate(FIFO_CASES)
    ]


def test_unit_cost_matches_reference_implementation(spark, random_stock):
    layers, sales = random_stock

    def compute_expected_cost(product: int, demand: Decimal) -> Decimal:
        product_layers = [
            (row[4] or 0, row[5] or 0) for row in layers if row[1] == product
        ]
        for index, (qty, unit_cost) in enumerate(product_layers):
            older_qty = sum(layer[0] for layer in product_layers[:index])
            if int(qty) >= int(demand - older_qty):
                if older_qty == 0 and qty >= demand:
                    return unit_cost
                total_cost = (
                    sum(q * c for q, c in product_layers[:index])
                    + (demand - older_qty) * unit_cost
                )
                return (
                    round_to_six_places(total_cost / demand)
                    if demand > 0
                    else FALLBACK_COST
                )
        return FALLBACK_COST

    costed_df = fifo.fifo_unit_cost(
        make_df(spark, SALES_SCHEMA, sales), make_df(spark, "cost_layers", layers)
    )
    expected = [
        (seq_no, compute_expected_cost(product, qty))
        for product, _, _, seq_no, qty in sales
    ]
    assert values(costed_df, "pos_product_id", "unit_cost") == expected


def test_depletion_matches_reference_implementation(spark, random_stock):
    layers, sales = random_stock
    remaining_qty = {row[0]: row[4] for row in layers if (row[4] or 0) > 0}
    expected = []
    for product, _, day, seq_no, qty in sales:
        available_layers = [
            row
            for row in layers
            if row[1] == product and row[3] <= day and row[0] in remaining_qty
        ]
        unit_cost = FALLBACK_COST
        if 0 < qty <= sum(remaining_qty[row[0]] for row in available_layers):
            unfilled_qty, total_cost = qty, Decimal(0)
            for row in available_layers:
                consumed_qty = min(unfilled_qty, remaining_qty[row[0]])
                remaining_qty[row[0]] -= consumed_qty
                unfilled_qty = unfilled_qty - consumed_qty
                total_cost = total_cost + consumed_qty * (row[5] or 0)
            unit_cost = round_to_six_places(total_cost / qty)
        expected.append(
            (seq_no, unit_cost, sum(remaining_qty[row[0]] for row in available_layers))
        )

    layers_df = make_df(spark, "cost_layers", layers)
    costed_df = fifo.compute_fifo_depleting_cost(
        make_df(spark, SALES_SCHEMA, sales), layers_df
    )
    assert values(costed_df, "pos_product_id", "unit_cost", "stock_left") == expected
    remaining_df = fifo.consume_layers(layers_df, fifo.sum_stock_used(costed_df))
    assert values(remaining_df, "layer_id", "qty") == sorted(remaining_qty.items())


def test_depletion_preserves_state_across_arrow_batches(spark, set_conf):
    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    layers_df = make_df(spark, "cost_layers", [(1, 1, 1, "2024-01-01", 5, 10)])
    sales = [
        (1, 1, f"2024-01-0{day}", "", qty)
        for day, qty in enumerate([2, 4, 2, 2, 1], start=1)
    ]
    costed_df = fifo.compute_fifo_depleting_cost(
        make_df(spark, SALES_SCHEMA, sales), layers_df
    )
    assert [row[1] for row in values(costed_df, "sales_date", "stock_left")] == [
        3,
        3,
        1,
        1,
        0,
    ]
