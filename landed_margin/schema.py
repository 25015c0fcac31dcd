"""Declared schemas of the four source sheets and the stored fact."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B, TS = (T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(),
                     T.BooleanType(), T.TimestampNTZType())


def struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Raw order lines as uploaded: every value is text except the landing time.
ORDER_LINE_FIELDS = [
    ("order_id", S), ("order_date", S), ("customer_id", S), ("customer_name", S),
    ("region", S), ("province", S), ("city", S), ("product_id", S), ("model", S),
    ("category", S), ("qty", S), ("unit_price", S), ("line_total", S), ("unit_cost", S),
    ("remarks", S), ("source_file", S), ("loaded_at", TS),
]
PRODUCT_FIELDS = [
    ("product_id", S), ("model", S), ("model_category", S),
    ("unit_weight_g", D), ("units_per_sack", D), ("list_price", D),
]
TARIFF_FIELDS = [
    ("city", S), ("freight_rate", S), ("rate_basis", S), ("freight_payer", S), ("carrier", S),
]
CUSTOMER_FIELDS = [
    ("customer_id", S), ("customer_name", S), ("region", S), ("province", S),
    ("city", S), ("segment", S), ("registered_at", TS),
]

# Columns a source must have; the rest of a declared schema is optional.
REQUIRED = {
    "order_lines": [name for name, _ in ORDER_LINE_FIELDS if name not in ("remarks", "source_file", "loaded_at")],
    "product_master": ["product_id", "unit_weight_g", "units_per_sack"],
    "freight_tariffs": [name for name, _ in TARIFF_FIELDS],
    "customer_master": [],
}

SOURCE_FIELDS = {
    "order_lines": ORDER_LINE_FIELDS,
    "product_master": PRODUCT_FIELDS,
    "freight_tariffs": TARIFF_FIELDS,
    "customer_master": CUSTOMER_FIELDS,
}

# Spreadsheet headers of the original workbook and the canonical names they map to.
SOURCE_HEADERS = {
    "order_lines": {
        "Nomor_PO": "order_id", "Tanggal_PO": "order_date", "ID_Pelanggan": "customer_id",
        "Nama_Pelanggan": "customer_name", "Wilayah": "region", "Provinsi": "province",
        "Kota": "city", "ID_Produk": "product_id", "Nama_Model": "model",
        "Kategori": "category", "Qty": "qty", "Harga_Satuan": "unit_price",
        "Total_Harga": "line_total", "Modal_Unit": "unit_cost",
    },
    "product_master": {
        "Tipe_ID (Unique)": "product_id", "Kategori_Model (Kategori)": "model_category",
        "Berat_Asli": "unit_weight_g", "Karung_Ukuran_60Kg": "units_per_sack",
    },
    "freight_tariffs": {
        "Kota_Logistik": "city", "Estimasi_Biaya": "freight_rate", "Satuan_Biaya": "rate_basis",
        "Penanggung_Biaya": "freight_payer", "Nama_Ekspedisi": "carrier",
    },
    "customer_master": {},
}

# Cleaned order lines: typed, with calendar columns after the order date.
CLEAN_LINE_FIELDS = [
    ("order_id", S), ("order_date", TS), ("month", I), ("month_name", S), ("year", I),
    ("quarter", S), ("customer_id", S), ("customer_name", S), ("region", S),
    ("province", S), ("city", S), ("product_id", S), ("model", S), ("category", S),
    ("qty", D), ("unit_price", D), ("line_total", D), ("unit_cost", D),
    ("remarks", S), ("source_file", S), ("loaded_at", TS),
]
ENRICH_FIELDS = [
    ("units_per_sack", D), ("unit_weight_g", D), ("freight_rate", D),
    ("rate_basis", S), ("freight_payer", S), ("carrier", S),
]
ALLOCATION_FIELDS = [("basis_class", S), ("unit_freight", D)]
MEASURE_FIELDS = [
    ("unit_overhead", D), ("unit_landed_cost", D), ("unit_profit", D), ("gross_profit", D),
    ("margin_pct", D), ("revenue", D), ("landed_cost", D), ("total_profit", D),
]
FACT_FIELDS = CLEAN_LINE_FIELDS + ENRICH_FIELDS + ALLOCATION_FIELDS + MEASURE_FIELDS

CLEAN_LINE_COLUMNS = [n for n, _ in CLEAN_LINE_FIELDS]
ENRICHED_COLUMNS = CLEAN_LINE_COLUMNS + [n for n, _ in ENRICH_FIELDS]
ALLOCATED_COLUMNS = ENRICHED_COLUMNS + [n for n, _ in ALLOCATION_FIELDS]
FACT_COLUMNS = [n for n, _ in FACT_FIELDS]
FACT_SCHEMA = struct(FACT_FIELDS)
CLEAN_LINE_SCHEMA = struct(CLEAN_LINE_FIELDS)
ORDER_LINE_SCHEMA = struct(ORDER_LINE_FIELDS)
