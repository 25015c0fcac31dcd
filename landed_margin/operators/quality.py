"""Data-quality reports on the sources and the costing.

Each report pre-aggregates the order lines on its grouping key before any
join or second aggregation, so a hot customer, product or order reaches the
shuffle as a handful of partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from landed_margin.config import DEFAULT_CONFIG, CostingConfig
from landed_margin.functions.dates import parse_order_date
from landed_margin.functions.numbers import parse_number, strip_ws
from landed_margin.operators import sql_parts as q
from landed_margin.operators.cleaning import CLEAN_ORDER_LINES_SQL, clean_order_lines
from landed_margin.operators.costing import FACT_CTES, SACK, SHIPMENT, NONE, with_basis_class
from landed_margin.schema import ORDER_LINE_FIELDS
from landed_margin.sources.readers import conform, normalize_missing
from landed_margin.sources.warehouse import set_aside

_col = F.col
#: Columns of the sources that hold numbers typed as text.
NUMBER_COLUMNS = ("qty", "unit_price", "line_total", "unit_cost", "freight_rate")
SHARED_LINE_COLUMNS = [n for n, _ in ORDER_LINE_FIELDS if n not in ("source_file", "loaded_at")]


def duplicate_master_keys(clean_lines: DataFrame, products: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Product codes and tariff cities listed more than once, and how many
    clean order lines each multiplies (counted before any fan-out)."""
    def dup(df: DataFrame, key: str, source: str) -> DataFrame:
        return (df.groupBy(key).agg(F.count(F.lit(1)).alias("entries"))
                .where(_col("entries") >= 2)
                .select(F.lit(source).alias("source"), _col(key).alias("key_value"), "entries"))

    def line_counts(key: str) -> DataFrame:
        return clean_lines.groupBy(key).agg(F.count(F.lit(1)).alias("affected_lines")) \
            .withColumnRenamed(key, "line_key")

    out = []
    for source, df, key in (("product_master", products, "product_id"), ("freight_tariffs", tariffs, "city")):
        keys = dup(df, key, source)
        counts = line_counts(key)
        joined = keys.join(counts, keys.key_value.eqNullSafe(counts.line_key), "left")
        out.append(joined.select("source", "key_value", "entries",
                                 F.coalesce(_col("affected_lines"), F.lit(0)).cast("bigint")
                                 .alias("affected_lines")))
    return out[0].unionByName(out[1])


def unmatched_lines(clean_lines: DataFrame, products: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Product codes and cities of clean lines with no master entry, which
    therefore get default costing, with their lines, units and revenue."""
    def by_key(key: str) -> DataFrame:
        return (clean_lines.groupBy(key)
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.sum("qty").alias("volume"),
                     F.sum("line_total").alias("revenue")))

    prod_keys = products.select(_col("product_id").alias("master_key")).distinct()
    city_keys = tariffs.select(_col("city").alias("master_key")).distinct()
    products_out = (by_key("product_id")
                    .join(prod_keys, _col("product_id") == _col("master_key"), "left_anti")
                    .select(F.lit("product").alias("kind"), _col("product_id").alias("key_value"),
                            "lines", "volume", "revenue"))
    cities_out = (by_key("city")
                  .join(city_keys, _col("city").eqNullSafe(_col("master_key")), "left_anti")
                  .select(F.lit("city").alias("kind"), _col("city").alias("key_value"),
                          "lines", "volume", "revenue"))
    return products_out.unionByName(cities_out)


def mixed_freight_orders(enriched: DataFrame, cfg: CostingConfig = DEFAULT_CONFIG) -> DataFrame:
    """Orders mixing per-shipment lines with per-sack or free lines."""
    c = with_basis_class(enriched, cfg)
    cls = _col("basis_class")
    agg = (c.groupBy("order_id")
           .agg(F.count(F.when(cls == SHIPMENT, 1)).alias("shipment_lines"),
                F.count(F.when(cls == SACK, 1)).alias("sack_lines"),
                F.count(F.when(cls == NONE, 1)).alias("none_lines"),
                F.count_distinct("city").alias("cities")))
    return agg.where((_col("shipment_lines") > 0) & (_col("sack_lines") + _col("none_lines") > 0))


def shipment_freight_by_order(allocated: DataFrame) -> DataFrame:
    """Shipment freight allocated per order, city and rate, against the order's
    shipment units: allocated = freight_rate * city_qty / order_qty."""
    agg = (allocated.where(_col("basis_class") == SHIPMENT)
           .groupBy("order_id", "city", "freight_rate")
           .agg(F.sum(_col("unit_freight") * _col("qty")).alias("allocated"),
                F.sum("qty").alias("city_qty")))
    order_qty = F.sum("city_qty").over(Window.partitionBy("order_id"))
    return agg.withColumn("order_qty", order_qty)


def repeated_order_lines(raw_lines: DataFrame) -> DataFrame:
    """Sets of two or more raw lines equal in every column but the upload and
    landing time (nulls equal, text exact), with copies, distinct uploads and
    first and last landing.

    Hashes are counted first, so that only lines whose hash repeats are compared whole.
    """
    lines = raw_lines.withColumn("line_hash", F.xxhash64(*SHARED_LINE_COLUMNS))
    hashes = set_aside(lines.groupBy("line_hash").count().where("count >= 2").select("line_hash"))
    return (lines.join(hashes, "line_hash", "left_semi").groupBy(*SHARED_LINE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("source_file").alias("uploads"),
                 F.min("loaded_at").alias("first_loaded_at"),
                 F.max("loaded_at").alias("last_loaded_at"))
            .where(_col("copies") >= 2))


def region_spelling_variants(clean_lines: DataFrame) -> DataFrame:
    """Region, province and city values that differ only in case or
    surrounding white space, with their spellings and lines."""
    fields = F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), _col(f).alias("raw")) for f in ("region", "province", "city")]))
    spellings = (clean_lines.select(fields.alias("v")).select("v.field", "v.raw")
                 .where(_col("raw").isNotNull())
                 .groupBy("field", "raw").agg(F.count(F.lit(1)).alias("lines")))
    folded = spellings.withColumn("folded_value", F.lower(strip_ws(_col("raw"))))
    return (folded.groupBy("field", "folded_value")
            .agg(F.count(F.lit(1)).alias("spellings"),
                 F.array_join(F.array_sort(F.collect_list("raw")), "|").alias("variants"),
                 F.sum("lines").alias("lines"))
            .where(_col("spellings") >= 2))


def customer_name_variants(clean_lines: DataFrame) -> DataFrame:
    """Customers whose lines carry two or more names or cities."""
    combos = (clean_lines.groupBy("customer_id", "customer_name", "city")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_total").alias("revenue")))
    per_customer = (combos.groupBy("customer_id")
                    .agg(F.count_distinct("customer_name").alias("names"),
                         F.count_distinct("city").alias("cities"),
                         F.sum("lines").alias("lines"),
                         F.sum("revenue").alias("revenue")))
    return per_customer.where((_col("names") >= 2) | (_col("cities") >= 2))


def late_order_lines(clean_lines: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Per landing month: lines, lines landing more than ``late_after_days``
    days after the order date, their revenue and the longest delay."""
    micros = F.timestamp_diff("MICROSECOND", _col("order_date"), _col("loaded_at"))
    delay = F.floor(micros / F.lit(86_400_000_000.0)).cast("int")
    dated = (clean_lines.where(_col("order_date").isNotNull())
             .select(F.date_format("loaded_at", "yyyy-MM").alias("landing_month"),
                     delay.alias("delay_days"), "line_total"))
    late = _col("delay_days") > late_after_days
    return (dated.groupBy("landing_month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(late, 1)).alias("late_lines"),
                 F.sum(F.when(late, _col("line_total")).otherwise(F.lit(0.0))).alias("late_revenue"),
                 F.max("delay_days").alias("max_delay_days")))


def unprofitable_lines(fact: DataFrame) -> DataFrame:
    """Costed lines that lose money once freight is counted (all regions)."""
    return fact.where(_col("gross_profit") < 0).select(
        "order_id", "region", "city", "product_id", "model", "qty", "unit_price",
        "unit_landed_cost", "unit_freight", "gross_profit", "margin_pct")


# Reference SQL (DuckDB).
DUPLICATE_MASTER_KEYS_SQL = f"""WITH clean AS ({CLEAN_ORDER_LINES_SQL}),
pk AS (SELECT product_id AS k, count(*) AS entries FROM product_master GROUP BY product_id HAVING count(*) >= 2),
ck AS (SELECT city AS k, count(*) AS entries FROM freight_tariffs GROUP BY city HAVING count(*) >= 2)
SELECT 'product_master' AS source, k AS key_value, entries,
       (SELECT count(*) FROM clean WHERE clean.product_id = pk.k) AS affected_lines FROM pk
UNION ALL
SELECT 'freight_tariffs', k, entries,
       (SELECT count(*) FROM clean WHERE clean.city IS NOT DISTINCT FROM ck.k) FROM ck"""

UNMATCHED_LINES_SQL = f"""WITH clean AS ({CLEAN_ORDER_LINES_SQL})
SELECT 'product' AS kind, product_id AS key_value, count(*) AS lines, sum(qty) AS volume,
       sum(line_total) AS revenue
FROM clean WHERE NOT EXISTS (SELECT 1 FROM product_master p WHERE p.product_id = clean.product_id)
GROUP BY product_id
UNION ALL
SELECT 'city', city, count(*), sum(qty), sum(line_total)
FROM clean WHERE NOT EXISTS (SELECT 1 FROM freight_tariffs t WHERE t.city IS NOT DISTINCT FROM clean.city)
GROUP BY city"""

MIXED_FREIGHT_ORDERS_SQL = f"""WITH {FACT_CTES}
SELECT * FROM (
  SELECT order_id, count(*) FILTER (WHERE basis_class = 'shipment') AS shipment_lines,
         count(*) FILTER (WHERE basis_class = 'sack') AS sack_lines,
         count(*) FILTER (WHERE basis_class = 'none') AS none_lines,
         count(DISTINCT city) AS cities
  FROM classified GROUP BY order_id)
WHERE shipment_lines > 0 AND sack_lines + none_lines > 0"""

SHIPMENT_FREIGHT_BY_ORDER_SQL = f"""WITH {FACT_CTES},
agg AS (SELECT order_id, city, freight_rate, sum(unit_freight * qty) AS allocated,
               sum(qty) AS city_qty
        FROM allocated WHERE basis_class = 'shipment' GROUP BY order_id, city, freight_rate)
SELECT *, CAST(sum(CAST(round_even(city_qty * 10000, 0) AS DECIMAL(38,0))) OVER (PARTITION BY order_id)
              AS DOUBLE) / 10000 AS order_qty
FROM agg"""

_SHARED = ", ".join(SHARED_LINE_COLUMNS)
REPEATED_ORDER_LINES_SQL = f"""
SELECT {_SHARED}, count(*) AS copies, count(DISTINCT source_file) AS uploads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM order_lines GROUP BY ALL HAVING count(*) >= 2"""

REGION_SPELLING_VARIANTS_SQL = f"""WITH clean AS ({CLEAN_ORDER_LINES_SQL}),
vals AS (SELECT 'region' AS field, region AS raw FROM clean UNION ALL
         SELECT 'province', province FROM clean UNION ALL SELECT 'city', city FROM clean),
sp AS (SELECT field, raw, count(*) AS lines FROM vals WHERE raw IS NOT NULL GROUP BY field, raw)
SELECT field, lower({q.trim_ws('raw')}) AS folded_value, count(*) AS spellings,
       array_to_string(list_sort(list(raw)), '|') AS variants, CAST(sum(lines) AS BIGINT) AS lines
FROM sp GROUP BY field, folded_value HAVING count(*) >= 2"""

CUSTOMER_NAME_VARIANTS_SQL = f"""WITH clean AS ({CLEAN_ORDER_LINES_SQL})
SELECT * FROM (
  SELECT customer_id, count(DISTINCT customer_name) AS names, count(DISTINCT city) AS cities,
         count(*) AS lines, sum(line_total) AS revenue
  FROM clean GROUP BY customer_id)
WHERE names >= 2 OR cities >= 2"""

LATE_ORDER_LINES_SQL = f"""WITH clean AS ({CLEAN_ORDER_LINES_SQL}),
d AS (SELECT strftime(loaded_at, '%Y-%m') AS landing_month,
             CAST(floor((epoch_us(loaded_at) - epoch_us(order_date)) / 86400000000.0) AS INTEGER) AS delay_days,
             line_total
      FROM clean WHERE order_date IS NOT NULL)
SELECT landing_month, count(*) AS lines, count(*) FILTER (WHERE delay_days > 30) AS late_lines,
       sum(CASE WHEN delay_days > 30 THEN line_total ELSE 0.0 END) AS late_revenue,
       max(delay_days) AS max_delay_days
FROM d GROUP BY landing_month"""

UNPROFITABLE_LINES_SQL = f"""WITH {FACT_CTES}
SELECT order_id, region, city, product_id, model, qty, unit_price, unit_landed_cost, unit_freight,
       gross_profit, margin_pct
FROM fact WHERE gross_profit < 0"""


def double_counted_revenue(raw_lines: DataFrame, products: DataFrame, tariffs: DataFrame) -> DataFrame:
    """How far repeated lines and duplicate master entries inflate each region's lines and revenue.

    ``raw_lines`` are the order lines as uploaded. Copies become one line that
    carries their number, and the joins add how often the masters list its
    product and city: reported = net + repeats + fan-out.
    """
    copies = raw_lines.groupBy(*SHARED_LINE_COLUMNS).agg(
        F.count("*").alias("copies"), F.min("source_file").alias("source_file"), F.min("loaded_at").alias("loaded_at"))
    lines = clean_order_lines(conform(copies, "order_lines", missing_to_null=True), carried=("copies",)).where(_col("region").isNotNull())
    entries = lambda master, key, name: master.groupBy(_col(key).alias(f"listed_{key}")).agg(F.count("*").alias(name))
    matched = (lines.join(entries(products, "product_id", "products"), _col("product_id") == _col("listed_product_id"), "left")
               .join(entries(tariffs, "city", "tariffs"), _col("city").eqNullSafe(_col("listed_city")), "left"))
    matches = F.coalesce("products", F.lit(1)) * F.coalesce("tariffs", F.lit(1))
    parts = {"reported": _col("copies") * matches, "net": F.lit(1), "repeat": _col("copies") - 1, "fanout": _col("copies") * (matches - 1)}
    sums = []
    for name, times in parts.items():
        sums += [F.sum(times).alias(f"{name}_lines"), F.sum(times * _col("line_total")).alias(f"{name}_revenue")]
    inflation = F.try_divide(_col("reported_revenue") - _col("net_revenue"), _col("net_revenue")) * 100
    return matched.groupBy("region").agg(*sums).withColumn("inflation_pct", inflation)


def source_profile(source: str, df: DataFrame) -> DataFrame:
    """Rows, missing and unreadable values of every column of a source, counted in one pass."""
    profiles = []
    for field in df.schema.fields:
        value = _col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            missing = normalize_missing(value).isNull()
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            missing = value.isNull() | F.isnan(value)
        else:
            missing = value.isNull()
        read = parse_number if field.name in NUMBER_COLUMNS else parse_order_date if field.name == "order_date" else None
        unreadable = ~missing & read(value.cast("string")).isNull() if read else F.lit(False)
        profiles.append(F.struct(F.lit(field.name).alias("column_name"), F.count_if(missing).alias("missing"), F.count_if(unreadable).alias("unreadable")))
    counted = df.agg(F.count("*").alias("row_count"), F.array(*profiles).alias("columns"))
    return counted.select(F.lit(source).alias("source"), "row_count", F.explode("columns").alias("column")).select(
        "source", "column.column_name", "row_count", "column.missing", "column.unreadable")
