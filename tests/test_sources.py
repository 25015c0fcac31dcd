"""Source readers: padded workbook headers, CSV as typed, required columns."""

import csv
import os

import pytest

from landed_margin.schema import SOURCE_FIELDS, struct
from landed_margin.sources.readers import conform, read_order_lines, read_products, read_raw_order_lines


def write_csv(folder, name, header, rows):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(header)
        w.writerows(rows)
    return path


def test_workbook_headers_are_trimmed_and_mapped(spark, scratch):
    # Invented upload rows for the test, with the original sheet's headers padded.
    header = [" Nomor_PO ", "Tanggal_PO", " ID_Pelanggan", "ID_Produk ", "Qty", "Harga_Satuan",
              "Total_Harga", "Modal_Unit", "Kategori", "Wilayah", "Nama_Pelanggan", "Provinsi", "Kota", "Nama_Model", "Catatan Gudang"]
    rows = [["PO/1", "2025-01-10", "C1", "P1", " 40 ", "1000", "40000", "700", "3", " Barat", "", "J1", "Alpha", "Bulat", "rak 2"],
            ["  ", "2025-01-11", "C2", "#N/A", "x", "-", "n/a", "", "NaN", "Timur", "Toko", "J1", "Alpha", "Bulat", ""]]
    path = write_csv(scratch, "lines.csv", header, rows)
    df = read_order_lines(spark, path, fmt="csv")
    assert df.columns[:3] == ["order_id", "order_date", "customer_id"]
    assert df.columns[-1] == "Catatan Gudang"
    got = df.orderBy("order_date").collect()
    assert got[0].order_id == "PO/1" and got[0].qty == " 40 " and got[0].region == " Barat"
    assert got[0].category == "3" and got[0].customer_name is None
    assert got[1].order_id is None and got[1].product_id is None and got[1].category is None
    raw = read_raw_order_lines(spark, path, fmt="csv").orderBy("order_date").collect()
    assert raw[1].order_id == "  " and raw[1].product_id == "#N/A"


@pytest.mark.parametrize("source", ["order_lines", "freight_tariffs"])
def test_every_column_that_costing_or_reports_need_is_required(spark, source):
    optional = {"remarks", "source_file", "loaded_at"}
    whole = spark.createDataFrame([], struct(SOURCE_FIELDS[source]))
    for column in set(whole.columns) - optional:
        with pytest.raises(ValueError, match=f"{source} .*{column}"):
            conform(whole.drop(column), source)
    assert conform(whole.drop(*optional), source).columns == whole.columns


def test_missing_required_column_fails_early(spark, scratch):
    path = write_csv(scratch, "products.csv", ["model", "Berat_Asli"], [["Bulat", "50"]])
    with pytest.raises(ValueError, match="product_id"):
        read_products(spark, path, fmt="csv")


def test_product_csv_numbers_are_typed(spark, scratch):
    path = write_csv(scratch, "products.csv", ["Tipe_ID (Unique)", "Berat_Asli", "Karung_Ukuran_60Kg"],
                     [["P1 ", "50", ""], ["P2", "x", "200"]])
    got = {r.product_id: (r.unit_weight_g, r.units_per_sack) for r in read_products(spark, path, "csv").collect()}
    assert got == {"P1 ": (50.0, None), "P2": (None, 200.0)}
