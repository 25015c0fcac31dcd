"""Costed order lines made up for tests."""

from datetime import datetime

from landed_margin.config import MONTH_NAMES_ID
from landed_margin.schema import FACT_COLUMNS, FACT_SCHEMA

USUAL = {
    "order_id": "PO1", "customer_id": "C1", "customer_name": "Toko", "region": "Jawa", "province": "J1", "city": "Alpha",
    "product_id": "P1", "model": "Bulat", "category": "A", "qty": 1.0, "unit_price": 10.0, "unit_cost": 6.0, "unit_overhead": 0.0,
    "freight_rate": 0.0, "basis_class": "none", "unit_freight": 0.0,
}


def facts(spark, *lines):
    """Fact rows from (order date, changed columns); cost, profit and calendar columns follow from them."""
    rows = []
    for date, changes in lines:
        row = dict.fromkeys(FACT_COLUMNS) | USUAL | changes
        if date:
            when = datetime.fromisoformat(date)
            row |= {"order_date": when, "year": when.year, "month": when.month, "month_name": MONTH_NAMES_ID[when.month - 1], "quarter": f"Q{(when.month + 2) // 3}"}
        row["unit_landed_cost"] = row["unit_cost"] + row["unit_overhead"] + row["unit_freight"]
        row["unit_profit"] = row["unit_price"] - row["unit_landed_cost"]
        row["gross_profit"] = row["total_profit"] = row["unit_profit"] * row["qty"]
        row["landed_cost"] = row["unit_landed_cost"] * row["qty"]
        row["revenue"] = row["line_total"] = changes.get("revenue", row["unit_price"] * row["qty"])
        row["margin_pct"] = round(row["unit_profit"] / row["unit_price"] * 100, 2) if row["unit_price"] else 0.0
        rows.append(tuple(row[name] for name in FACT_COLUMNS))
    return spark.createDataFrame(rows, FACT_SCHEMA)
