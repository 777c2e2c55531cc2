"""Long quoted fields, line breaks after times, and missing-value texts of the export."""

import datetime as dt
import os
from starloom.functions.timeparse import lenient_timestamp
from starloom.plans.warehouse import Warehouse
from starloom.sources.csv_export import read_export_csv


def test_a_time_with_a_trailing_line_break_is_no_time(spark):
    rows = spark.createDataFrame([("1/4/2020 4:09",), ("1/4/2020 4:09\n",)], "t string").select(lenient_timestamp("t").alias("t")).collect()
    assert [r["t"] is None for r in rows] == [False, True]


def test_times_are_read_part_by_part_without_splitting(spark):
    texts = ["1/4/2020 4:09", "12/31/2021 23:59", "2/30/2021 1:00", "1/1/2021 24:00", "1/1/21 1:00", "1/1/2021", "", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string").select(lenient_timestamp("t").alias("t"))
    assert [r["t"] for r in frame.collect()] == [dt.datetime(2020, 1, 4, 4, 9), dt.datetime(2021, 12, 31, 23, 59)] + [None] * 6
    # Splitting compiles its pattern anew for each line, which took most of the time.
    assert "split(" not in frame._jdf.queryExecution().optimizedPlan().toString()


def test_missing_value_texts_of_the_export(spark, workdir):
    with open(os.path.join(workdir, "lines.csv"), "w", encoding="latin-1") as f:
        f.write("Order Item Id,Sales,Customer Fname\n1,NaN,None\n2,1.5,Ann\n")  # made-up lines
    rows = {r["order_item_id"]: (r["sales"], r["customer_fname"]) for r in read_export_csv(spark, workdir).collect()}
    assert rows == {1: (None, None), 2: (1.5, "Ann")}


def test_one_dimension_scans_only_its_columns(spark, sf_small):
    plan = Warehouse.from_export(spark, sf_small, store=False).dim_date._jdf.queryExecution().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("order_date_dateorders" in s and "customer_fname" not in s for s in scans)
