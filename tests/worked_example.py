"""A fifteen-line worked example covering every freight branch.

Expected values follow from the costing rules by hand. Names are invented.
"""

from landed_margin.schema import ORDER_LINE_FIELDS, PRODUCT_FIELDS, TARIFF_FIELDS, struct

LINES = [
    # order_id, order_date, customer_id, region, province, city, product_id, model, category,
    # qty, unit_price, line_total, unit_cost
    ("PO1", "2025-01-10", "C1", "Jawa", "J1", "Alpha", "P1", "Bulat", "A", "1000", "2000", "2000000", "900"),
    ("PO1", "2025-01-10", "C1", "Jawa", "J1", "Alpha", "P2", "Oval", "B", "500", "1000", "500000", "700"),
    ("PO2", "2025-02-05", "C2", "Sumatera", "S1", "Beta", "P1", "Bulat", "A", "100", "2000", "190000", "900"),
    ("PO2", "2025-02-05", "C2", "Sumatera", "S1", "Beta", "P2", "Oval", "B", "200", "1000", "200000", "700"),
    ("PO2", "2025-02-05", "C2", None, "S1", "Beta", "P2", "Oval", "B", "300", "1000", "300000", "700"),
    ("PO2", "2025-02-05", "C2", "Sumatera", "S1", "Alpha", "P1", "Bulat", "A", "50", "2000", "100000", "900"),
    ("PO3", "2024-01-20", "C1", "Jawa", "J1", "Alpha", "P3", "Bulat", "C", "2", "3000", "6000", "1000"),
    ("PO4", "2025-02-30", "C1", "Jawa", "J1", "Alpha", "P4", "Oval", "A", "10", "x", "x", "500"),
    ("PO5", "2025-04-01", "C3", "Kalimantan", None, "Gamma", "P1", "Bulat", "A", "100", "2000", "200000", "900"),
    ("PO6", "2025-07-15", "C4", "Kalimantan", "K1", "Zeta", "P9", "Oval", None, "10", "1000", "10000", "600"),
    ("PO7", "2025-10-01", "C5", "Jawa", "J2", "Delta", "P5", None, "A", "20", "1000", "20000", "950"),
    ("PO8", "2025-12-31", "C6", "Jawa", "J2", "Epsilon", "P2", "Oval", "B", "40", "1000", "40000", "700"),
    (None, "2025-03-01", "C1", "Jawa", "J1", "Alpha", "P1", "Bulat", "A", "5", "2000", "10000", "900"),
    ("PO9", "2025-03-01", "C1", "Jawa", "J1", "Alpha", "P1", "Bulat", "A", "0", "2000", "0", "900"),
    ("PO2", "2025-02-05", "C2", "Sumatera", "S1", "Beta", "P1", "Bulat", "A", "-5", "2000", "-10000", "900"),
]

PRODUCTS = [("P1", 50.0, 200.0), ("P2", 20.0, None), ("P3", 25.0, 0.0), ("P4", 0.0, None), ("P5", None, None)]

TARIFFS = [
    ("Alpha", "100000", "Per Karung 60Kg"), ("Beta", "60000", "per PENGIRIMAN"),
    ("Gamma", "30000", "karung / pengiriman"), ("Delta", "nego", "Per Karung"), ("Epsilon", "5000", None),
]

# Per kept line (1-12): unit_freight, unit_landed_cost, landed_cost, gross_profit, margin_pct.
EXPECTED = [
    (500, 1400, 1400000, 600000, 30), (200, 900, 450000, 50000, 10),
    (100, 1000, 100000, 100000, 50), (100, 800, 160000, 40000, 20),
    (100, 800, 240000, 60000, 20), (500, 1400, 70000, 30000, 30),
    (100000, 101000, 202000, -196000, -3266.67), (0, 500, 5000, -5000, 0),
    (300, 1200, 120000, 80000, 40), (0, 600, 6000, 4000, 40),
    (0, 950, 19000, 1000, 5), (0, 700, 28000, 12000, 30),
]


def order_lines(spark):
    rows = []
    for i, (o, d, c, r, p, city, pid, m, cat, qty, price, total, cost) in enumerate(LINES, start=1):
        rows.append((o, d, c, c, r, p, city, pid, m, cat, qty, price, total, cost, f"line {i}",
                     "upload/example.xlsx", None))
    return spark.createDataFrame(rows, struct(ORDER_LINE_FIELDS))


def products(spark):
    return spark.createDataFrame([(pid, None, None, w, cap, None) for pid, w, cap in PRODUCTS],
                                 struct(PRODUCT_FIELDS))


def tariffs(spark):
    return spark.createDataFrame([(c, r, b, None, None) for c, r, b in TARIFFS], struct(TARIFF_FIELDS))
