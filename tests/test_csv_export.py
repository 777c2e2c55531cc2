"""The export read straight from Latin-1 CSV files: quoting, missing values, file order, staging."""

import os

import pytest

from starloom.plans.staging import stage_export_files
from starloom.sources.csv_export import clean_columns, read_export_csv
from starloom.sources.tables import SOURCE_COLUMN_NAMES

TITLES = {
    "order_item_id": "Order Item Id", "order_id": "Order Id", "order_date_dateorders": "order date (DateOrders)",
    "days_for_shipping_real": "Days for shipping (real)", "sales": "Sales", "product_name": "Product Name",
    "customer_city": "Customer City", "shipping_mode": "Shipping Mode",
}


def write_csv(path, rows):
    header = ",".join(TITLES[c] for c in TITLES)
    with open(path, "w", encoding="latin-1", newline="") as f:
        f.write(header + "\n")
        for row in rows:
            f.write(",".join(row) + "\n")


@pytest.fixture()
def export_dir(workdir):
    # Made-up order lines for the test, written as two Latin-1 export files.
    folder = os.path.join(workdir, "export")
    os.makedirs(folder)
    write_csv(os.path.join(folder, "part_a.csv"), [
        ["1", "10", "1/4/2020 4:09", "3", "12.5", '"Kayak, ""Pro"" edition"', "São Paulo", "Standard Class"],
        ["2", "10", "not a date", "NA", "N/A", "Tent", "Lima", ""],
    ] + [[str(100 + i), "11", "2/1/2020 10:00", "2", "1.0", "Ball", "Lima", "Same Day"] for i in range(400)]
      # The same line id again at the end of the file, in a later split than its first copy.
      + [["100", "11", "2/1/2020 10:00", "2", "99.0", "Ball", "Cusco", "Same Day"]])
    write_csv(os.path.join(folder, "part_b.csv"), [
        ["1", "10", "1/5/2020 5:00", "4", "13.0", "Kayak", "Quito", "First Class"],
    ])
    return folder


def test_quotes_missing_values_and_types(spark, export_dir):
    rows = {r.order_item_id: r for r in read_export_csv(spark, export_dir).collect()}
    assert rows[1].product_name in ('Kayak, "Pro" edition', "Kayak")
    first = [r for r in read_export_csv(spark, os.path.join(export_dir, "part_a.csv")).collect() if r.order_item_id == 1][0]
    assert first.product_name == 'Kayak, "Pro" edition' and first.customer_city == "São Paulo"
    assert rows[2].days_for_shipping_real is None and rows[2].sales is None and rows[2].shipping_mode is None
    assert isinstance(rows[1].sales, float)


def test_last_file_wins_across_splits(spark, export_dir, workdir):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        report = stage_export_files(spark, export_dir, os.path.join(workdir, "staged"), multi_line=False).first()
        staged = {r.order_item_id: r for r in spark.read.parquet(os.path.join(workdir, "staged")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (report.rows_read, report.duplicates_removed, report.rows_staged, report.order_date_nulls) == (404, 2, 402, 1)
    assert staged[1].customer_city == "Quito" and staged[1].sales == 13.0
    assert staged[100].customer_city == "Cusco"
    assert staged[1].customer_id is None


MISSING = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
           "NaN", "None", "n/a", "nan", "null"]
KEPT = [" NA", "na", "Null", "-", " two  spaces ", 'a "quote"', "line\nbreak, and comma", "carriage\rreturn", "\r\n", "São Paulo"]


def test_every_missing_value_text_is_null_and_other_text_stays(spark, workdir):
    # Field texts made up for the test.
    folder = os.path.join(workdir, "texts")
    os.makedirs(folder)
    quoted = ['"' + t.replace('"', '""') + '"' for t in [*MISSING, *KEPT]]
    texts = [*quoted, *MISSING]
    write_csv(os.path.join(folder, "part.csv"), [[str(i), "1", "1/4/2020 4:09", "NaN", "2.5", t, "x", "y"] for i, t in enumerate(texts)])
    stage_export_files(spark, folder, os.path.join(workdir, "staged"))
    found = {r.order_item_id: r for r in spark.read.parquet(os.path.join(workdir, "staged")).collect()}
    assert [found[i].product_name for i in range(len(texts))] == [None] * len(MISSING) + KEPT + [None] * len(MISSING)
    assert {r.days_for_shipping_real for r in found.values()} == {None}


def test_clean_columns_rules_and_collisions(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5)], ["Days for shipping (real)", "order date (DateOrders)", "A/B", "a  b", "x-y"])
    assert clean_columns(df).columns == ["days_for_shipping_real", "order_date_dateorders", "ab", "a__b", "x-y"]
    with pytest.raises(ValueError):
        clean_columns(spark.createDataFrame([(1, 2)], ["Sales", " sales "]))


def test_all_source_names_are_normalized_titles():
    assert all(n == n.strip().lower() and " " not in n for n in SOURCE_COLUMN_NAMES)
