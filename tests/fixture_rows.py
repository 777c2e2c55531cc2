"""A small order-line table with the awkward cases the warehouse must handle: a re-sent line, a
NULL and an unparseable order time, a missing customer, a missing city and shipping mode, a
half-cent profit, a customer whose latest line has no time, and two states for one city.
All names, places and amounts are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.tables import SOURCE_COLUMNS

FIXTURE_HEADER = (
    "order_item_id,order_id,order_date_dateorders,customer_id,customer_fname,customer_lname,customer_segment,"
    "customer_zipcode,product_card_id,category_name,product_price,order_city,order_state,order_country,latitude,"
    "shipping_mode,delivery_status,days_for_shipment_scheduled,days_for_shipping_real,late_delivery_risk,"
    "order_item_quantity,sales,order_profit_per_order,order_item_profit_ratio,order_item_discount_rate"
).split(",")

FIXTURE_LINES = [
    "1,10,12/30/2016 10:00,1,Ann,Lee,Consumer,725,100,Fishing,10.0,Lima,Lima,Peru,1.0001,Standard Class,Late delivery,4,6,1,1,999.0,1.0,0.10,0.0",
    "2,10,12/30/2016 10:00,1,Ann,Lee,Consumer,725,200,Cardio,20.0,Lima,Lima,Peru,1.0002,Standard Class,Late delivery,4,6,1,2,40.0,-4.0,-0.10,0.10",
    "1,10,12/30/2016 10:00,1,Ann,Lee,Consumer,725,100,Fishing,10.0,Lima,Lima,Peru,1.0001,Standard Class,Late delivery,4,6,1,1,10.0,1.005,0.10,0.0",
    "3,11,1/1/2017 9:05,1,Ann,Lee,Corporate,,100,Fishing,12.0,Lima,Callao,Peru,1.0006,Standard Class,Late delivery,4,5,1,1,12.0,3.0,0.25,0.05",
    "4,12,1/2/2017 0:00,2,Bo,,Consumer,725,200,Cardio,20.0,São Paulo,SP,Brasil,2.0,Standard Class,Advance shipping,4,2,0,1,20.0,5.0,0.25,0.0",
    "5,13,1/2/2017 8:00,3,Cy,Fox,Home Office,10001,100,Fishing,12.0,,Lima,Peru,3.0,First Class,Late delivery,1,2,1,1,12.0,2.0,0.17,0.0",
    "6,14,not a date,3,Cy,Fox,Consumer,10001,200,Cardio,25.0,Lima,Lima,Peru,1.0003,,Shipping on time,4,4,0,1,25.0,0.0,0.0,0.0",
    "7,15,1/2/2017 9:00,,Di,Roe,Consumer,,100,Fishing,12.0,Lima,Lima,Peru,1.0003,Standard Class,Shipping on time,4,4,0,1,12.0,1.0,0.08,0.0",
]

CONSTANTS = {"order_region": "South America", "market": "LATAM", "department_name": "Outdoors"}


def _typed(value: str, type_name: str):
    if value == "":
        return None
    if type_name == "bigint":
        return int(value)
    if type_name == "double":
        return float(value)
    return value


def fixture_lines(spark: SparkSession) -> DataFrame:
    """The fixture as order-line rows in file order (source line 2 onward)."""
    types = dict(SOURCE_COLUMNS)
    rows = []
    for i, line in enumerate(FIXTURE_LINES):
        given = dict(zip(FIXTURE_HEADER, line.split(",")))
        row = []
        for name, type_name in SOURCE_COLUMNS:
            if name in given:
                row.append(_typed(given[name], type_name))
            elif name in CONSTANTS:
                row.append(CONSTANTS[name])
            else:
                row.append(_typed({"bigint": "0", "double": "0.0"}.get(type_name, "x"), type_name))
        rows.append((*row, "export_a.csv", i + 2))
    schema = ", ".join(f"{n} {t}" for n, t in SOURCE_COLUMNS) + ", source_file string, source_line bigint"
    return spark.createDataFrame(rows, schema)
