"""Customer segments and exact unit totals on made-up lines."""

from datetime import datetime

from landed_margin.operators.customers import customer_segment_profitability, loyalty_unit_totals
from landed_margin.schema import CUSTOMER_FIELDS, struct
from tests.facts import facts


def test_the_latest_registration_decides_and_repeats_multiply_nothing(spark):
    early, late = datetime(2023, 1, 1), datetime(2024, 1, 1)
    registrations = [("C1", "Eceran", early), ("C1", "Nelayan", late), ("C1", "Nelayan", late), ("C1", "Grosir", None), ("C2", "Grosir", late),
                     ("C2", "Eceran", late), ("C2", None, late), ("C3", "Grosir", early), ("C3", None, late)]
    customers = spark.createDataFrame([(c, None, None, None, None, s, t) for c, s, t in registrations], struct(CUSTOMER_FIELDS))
    fact = facts(spark, *(("2024-01-01", {"customer_id": c, "order_id": o}) for c, o in (("C1", "A"), ("C1", "A"), ("C1", "B"), ("C2", "C"), ("C3", "D"), ("C9", "E"))))
    found = {(r.registered, r.segment): (r.customers, r.orders, r.volume, r.revenue, r.gross_profit, r.weighted_margin_pct) for r in customer_segment_profitability(fact, customers).collect()}
    assert found == {(True, "Nelayan"): (1, 2, 3, 30, 12, 40), (True, "Eceran"): (1, 1, 1, 10, 4, 40), (True, None): (1, 1, 1, 10, 4, 40), (False, None): (1, 1, 1, 10, 4, 40)}


def test_halves_go_to_the_even_neighbour(spark):
    quantities = {"a": [0.1, 0.2, 0.2], "b": [1.5], "c": [2.5], "d": [1234.5], "e": [1235.5], "f": [1e6, 0.4999], "g": [7.0]}
    fact = facts(spark, *(("2024-01-01", {"customer_id": c, "qty": q}) for c, values in quantities.items() for q in values), ("2024-01-01", {"city": None}))
    found = {r.customer_id: (r.volume_text, r.on_half) for r in loyalty_unit_totals(fact).collect()}
    assert found == {"a": ("0 unit", True), "b": ("2 unit", True), "c": ("2 unit", True), "d": ("1,234 unit", True), "e": ("1,236 unit", True),
                     "f": ("1,000,000 unit", False), "g": ("7 unit", False)}
