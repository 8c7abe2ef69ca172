import random

import pyarrow.parquet as pq

from starmart.reports.baskets import mine_association_rules
from starmart.reports.queries import basket_association_rules
from starmart.reports.sql import BASKET_ASSOCIATION_RULES
from starmart.schemas import PURCHASES
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_rows_equal,
    create_df,
)


def test_finds_rules_of_any_length_that_meet_min_support(spark, tmp_path):
    rng = random.Random(1)
    baskets = [rng.sample("aBcé🎬Ａ", rng.randint(1, 5)) for _ in range(400)]
    baskets += (
        [["x", "y", "y"]] * 22
        + [["x", "z"]] * 21
        + [[f"rare {n}"] for n in range(21_000)]
    )
    line_items = [(str(n), code) for n, codes in enumerate(baskets) for code in codes]
    rows = [(*line_item, None, 1, *[None] * 4) for line_item in line_items]
    pq.write_table(
        create_arrow_table(PURCHASES, rows), tmp_path / "user_purchase.parquet"
    )

    rules_df = basket_association_rules(spark, str(tmp_path))
    assert_matches_sql(rules_df, tmp_path, BASKET_ASSOCIATION_RULES)
    rules = {(*rule.antecedent, rule.consequent) for rule in rules_df.collect()}
    assert ("x", "y") in rules and ("x", "z") not in rules and max(map(len, rules)) >= 4


def test_basket_with_thousands_of_frequent_items_counts_towards_support(spark):
    codes = [str(n) for n in range(2_000)]
    baskets = [codes, ["0", "1"], *([code] for code in codes[2:])]
    line_items = [
        (str(n), code, 1) for n, basket in enumerate(baskets) for code in basket
    ]
    purchases_df = create_df(
        spark, "invoice_number string, stock_code string, quantity int", line_items
    )

    rules_df = mine_association_rules(purchases_df, min_baskets=2)
    assert_rows_equal(
        rules_df,
        [(("0",), "1", 2, 0.001, 1.0, 1000.0), (("1",), "0", 2, 0.001, 1.0, 1000.0)],
    )
