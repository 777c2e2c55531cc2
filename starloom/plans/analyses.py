"""Analyses of the order lines: restated revenue, demand, backlog, subtotals, buying sessions, baskets and returning customers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.numeric import exact_sum, to_decimal
from starloom.session import materialize

TIME = "order_date_dateorders"


def _total(amount: Column | str) -> Column:
    """A sum of money to the cent, NULL counting as 0."""
    return F.coalesce(exact_sum(amount, 2), F.lit(0)).cast("decimal(38,2)")


def monthly_revenue_restatement(staged: DataFrame, newest: DataFrame) -> DataFrame:
    """How the lines ``newest`` restate each month's revenue per market when they replace or join those in ``staged``.

    Only lines that change are matched by id: the revenue after is the revenue before, less that of replaced
    versions, plus that of the newest ones. A line corrected to another month or market lowers one row and raises
    another. Lines without a time or market add to no row.
    """

    def sales(lines: DataFrame, name: str) -> DataFrame:
        known = lines.filter(F.col(TIME).isNotNull() & F.col("market").isNotNull())
        return known.select(F.year(TIME).alias("year"), F.month(TIME).alias("month"), "market", to_decimal("sales", 2).alias(name))

    ids = newest.select("order_item_id")
    replaced = staged.join(ids, "order_item_id", "left_semi")
    added = newest.join(replaced.select("order_item_id"), "order_item_id", "left_anti")
    parts = [sales(staged, "before"), sales(replaced, "replaced"), sales(newest, "newest"), sales(added, "added")]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    sums = rows.groupBy("year", "month", "market").agg(*[_total(n).alias(n) for n in ("before", "replaced", "newest", "added")])
    correction = F.col("newest") - F.col("replaced") - F.col("added")
    money = {"revenue_before": F.col("before"), "new_revenue": F.col("added"), "correction_effect": correction, "revenue_after": F.col("before") + F.col("added") + correction}
    return sums.select("year", "month", "market", *[value.cast("decimal(38,2)").alias(name) for name, value in money.items()])


#: Forecasts repeat a product's mean units of so many months; the tables decide which.
MEMORIES = (1, 3, 6, 12)


def product_demand_forecast(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units of each product in the last three months and forecasts for them and the next three.

    A forecast is the mean of a product's latest months, months without lines included. How many months it looks
    back is chosen by the summed error over all products in earlier months: the forecasts for the last three months use
    only what was known before them. Every product and origin comes from one pass of conditional sums.
    """
    month = (F.floor(F.col("date_id") / 10000) * 12 + F.floor(F.col("date_id") / 100) % 100 - 1).cast("int")
    sold = fact.filter(F.col("date_id").isNotNull()).groupBy("product_sk", month.alias("m")).agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("units"))
    sold = materialize(sold, "monthly-units")
    first, last = sold.agg(F.min("m"), F.max("m")).first()
    if last is None:
        return fact.sparkSession.createDataFrame([], "product_id bigint, month date, actual_units bigint, forecast_units double")

    def units(since: int, until: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("m").between(since, until), F.col("units"))), F.lit(0))

    def mean(start: int, memory: int) -> Column:
        """What the months before ``start`` say about those from it on."""
        months = max(1, min(memory, start - first))
        return F.greatest(units(start - months, start - 1) / months, F.lit(0.0)).cast("double")

    tried, tested, ahead = last - 5, last - 2, last + 1
    sums = [units(m, m).cast("bigint").alias(f"u{m - tried}") for m in range(tried, ahead)]
    means = [mean(start, k).alias(f"{name}{k}") for name, start in (("tried", tried), ("tested", tested), ("ahead", ahead)) for k in MEMORIES]
    seen = dim_product.select("product_id", "product_sk").join(sold, "product_sk", "left")
    products = materialize(seen.groupBy("product_id").agg(*sums, *means), "product-demand")

    def error(name: str, k: int, months: range) -> Column:
        return sum((F.sum(F.abs(F.col(f"u{i}") - F.col(f"{name}{k}"))) for i in months), F.lit(0.0))

    early = [error("tried", k, range(3)) for k in MEMORIES]
    late = [error("tested", k, range(3, 6)) for k in MEMORIES]
    found = products.agg(*[e.alias(f"e{i}") for i, e in enumerate([*early, *late])]).first()
    errors = [e or 0.0 for e in found]
    n = len(MEMORIES)
    best_then = MEMORIES[min(range(n), key=lambda i: errors[i])]
    best_now = MEMORIES[min(range(n), key=lambda i: errors[i] + errors[n + i])]
    rows = []
    for m in range(tested, last + 4):
        day = F.make_date(F.lit(m // 12), F.lit(m % 12 + 1), F.lit(1)).alias("month")
        actual = F.col(f"u{m - tried}") if m <= last else F.lit(None).cast("bigint")
        forecast = F.col(f"tested{best_then}") if m <= last else F.col(f"ahead{best_now}")
        rows.append(F.struct(day, actual.alias("actual_units"), forecast.alias("forecast_units")))
    return products.select("product_id", F.explode(F.array(*rows)).alias("row")).select("product_id", "row.*")


def lines_in_transit_by_day(lines: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Order lines under way at the end of each day, by market, and how many of them are overdue.

    Every line adds one on the day it is ordered and takes one off on the day it is shipped, so a day's count is a
    running sum of daily changes, and no line is repeated for the days between. Lines without an order or shipping time
    don't count. A line is overdue once its scheduled days are over.
    """
    ordered, shipped = F.to_date(TIME), F.to_date("shipping_date_dateorders")
    due = F.greatest(F.date_add(ordered, F.col("days_for_shipment_scheduled").cast("int")), ordered)
    sales = F.coalesce(to_decimal("sales", 2, 12), F.lit(0)).cast("decimal(38,2)")
    dated = lines.filter(ordered.isNotNull() & shipped.isNotNull())

    def event(day: Column, line: int, overdue: int) -> Column:
        return F.struct(day.alias("full_date"), F.lit(line).alias("line"), F.lit(overdue).alias("overdue"), (sales * line).cast("decimal(38,2)").alias("amount"))

    under_way, late = shipped > ordered, F.col("days_for_shipment_scheduled").isNotNull() & (shipped > due)
    events = F.array(F.when(under_way, event(ordered, 1, 0)), F.when(under_way, event(shipped, -1, 0)), F.when(late, event(due, 0, 1)), F.when(late, event(shipped, 0, -1)))
    changes = dated.select("market", F.explode(F.array_compact(events)).alias("e")).select("market", "e.*")
    daily = changes.groupBy("full_date", "market").agg(F.sum("line").alias("line"), F.sum("overdue").alias("overdue"), F.sum("amount").alias("amount"))
    first, last = dim_date.agg(F.min("full_date"), F.max("full_date")).first()
    zero = [F.lit(0).alias("line"), F.lit(0).alias("overdue"), F.lit(0).cast("decimal(38,2)").alias("amount")]
    calendar = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("full_date")
    every = dated.select("market").distinct().select("market", calendar).select("full_date", "market", *zero)
    rows = every.unionByName(daily.filter(F.col("full_date") <= F.lit(last)))
    rows = rows.groupBy("full_date", "market").agg(F.sum("line").alias("line"), F.sum("overdue").alias("overdue"), F.sum("amount").alias("amount"))
    until = Window.partitionBy("market").orderBy("full_date")
    return rows.select(
        "full_date", "market", F.sum("line").over(until).alias("lines_in_transit"), F.sum("overdue").over(until).alias("overdue_lines"),
        F.sum("amount").over(until).cast("decimal(38,2)").alias("sales_in_transit"),
    )


_TIME_LEVELS = {"all": [], "year": ["year"], "month": ["year", "month"]}
_PLACE_LEVELS = {"all": [], "market": ["market"], "region": ["market", "order_region"]}
_FINEST = ["year", "month", "market", "order_region"]


def _subtotal_groups(cells: Column) -> Column:
    """The groups of all nine combinations of levels that an array of months and regions falls into, each once."""
    def groups(time: str, place: str) -> Column:
        shown = _TIME_LEVELS[time] + _PLACE_LEVELS[place]
        names = [F.lit(time).alias("time_level"), F.lit(place).alias("place_level")]
        value = lambda cell, c: (cell[c] if c in shown else F.when(F.lit(False), cell[c])).alias(c)
        return F.array_distinct(F.transform(cells, lambda cell: F.struct(*names, *[value(cell, c) for c in _FINEST])))

    return F.flatten(F.array(*[groups(t, p) for t in _TIME_LEVELS for p in _PLACE_LEVELS]))


def revenue_subtotals(fact: DataFrame, dim_date: DataFrame, dim_geography: DataFrame) -> DataFrame:
    """Revenue by all, year or month and by all, market or region, with orders and customers counted anew on each level.

    ``time_level`` and ``place_level`` tell a subtotal's NULL from a missing market. The months and regions of each order
    and each customer are brought together first. It then counts once in every group they fall into, so no task
    has to remember which ones it has counted.
    """
    joined = fact.join(dim_date.select("date_id", "year", "month"), "date_id").join(dim_geography.select("geography_id", "market", "order_region"), "geography_id")
    lines = materialize(joined.select(*_FINEST, "order_id", "customer_sk", "sales", "profit"), "revenue-lines")
    group = ["time_level", "place_level", *_FINEST]

    def counted(key: str, name: str) -> DataFrame:
        cells = lines.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*_FINEST)).alias("cells"))
        return cells.select(F.inline(_subtotal_groups(F.col("cells")))).groupBy(*group).agg(F.count(F.lit(1)).alias(name))

    sums = lines.groupBy(*_FINEST).agg(F.count(F.lit(1)).alias("lines"), exact_sum("sales", 2).alias("sales"), exact_sum("profit", 2).alias("profit"))
    sums = sums.select("lines", "sales", "profit", F.inline(_subtotal_groups(F.array(F.struct(*_FINEST)))))
    parts = [sums, counted("order_id", "orders"), counted("customer_sk", "customers")]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy(*group).agg(
        F.coalesce(F.sum("orders"), F.lit(0)).alias("total_orders"),
        F.coalesce(F.sum("customers"), F.lit(0)).alias("total_customers"),
        F.sum("lines").alias("total_line_items"),
        F.sum("sales").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("profit").cast("decimal(38,2)").alias("total_profit"),
    )


def customer_purchase_sessions(lines: DataFrame, pause_days: int = 30) -> DataFrame:
    """Each customer's buying sessions: runs of order lines with no pause of more than ``pause_days`` times 24 hours.

    Sessions are found on the different times of a customer, which are few even for one with a large share of all
    lines, and the lines are then counted by session.
    """
    dated = lines.filter(F.col("customer_id").isNotNull() & F.col(TIME).isNotNull())
    times = dated.select("customer_id", TIME).distinct()
    by_time = Window.partitionBy("customer_id").orderBy(TIME)
    starts = F.col(TIME) > F.lag(TIME).over(by_time) + F.make_dt_interval(F.lit(pause_days))
    numbered = times.withColumn("starts", F.when(starts, 1).otherwise(0))
    sessions = numbered.select("customer_id", TIME, (F.sum("starts").over(by_time) + 1).cast("int").alias("session_number"))
    return dated.join(sessions, ["customer_id", TIME]).groupBy("customer_id", "session_number").agg(
        F.min(TIME).alias("started_at"), F.max(TIME).alias("ended_at"), F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"), _total(to_decimal("sales", 2, 12)).alias("revenue"),
    )


def products_bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of products found in the same order, and how much more often than by chance.

    A product counts once in an order. ``lift`` is the share of orders that hold both over what it would be if the two
    were bought independently; above 1 they go together.
    """
    baskets = materialize(lines.select("order_id", F.col("product_card_id").alias("product")).distinct(), "baskets")
    orders = baskets.select("order_id").distinct().count()
    held = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    one, other = (baskets.withColumnRenamed("product", f"product_{x}") for x in "ab")
    pairs = one.join(other, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    for x in "ab":
        pairs = pairs.join(held.withColumnsRenamed({"product": f"product_{x}", "orders": f"orders_{x}"}), f"product_{x}")
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def customer_retention_cohorts(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many order again in each later month, and for how much.

    A cohort has a row for every month up to the latest of all lines, also for those in which none of it ordered.
    """
    dated = lines.filter(F.col("customer_id").isNotNull() & F.col(TIME).isNotNull())
    month = (F.year(TIME) * 12 + F.month(TIME) - 1).alias("month")
    spent = materialize(dated.groupBy("customer_id", month).agg(_total(to_decimal("sales", 2, 12)).alias("revenue")), "monthly-customers")
    last = spent.agg(F.max("month")).first()[0]
    won = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort")
    active = spent.select("month", "revenue", won).groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue"))
    cohorts = active.where("month = cohort").select("cohort", F.col("active").alias("cohort_customers"), F.explode(F.sequence("cohort", F.lit(last).cast("int"))).alias("month"))
    customers = F.coalesce("active", F.lit(0)).cast("bigint")
    share = F.round(customers.cast("decimal(20,0)") * 100 / F.col("cohort_customers").cast("decimal(20,0)"), 1)
    return cohorts.join(active, ["cohort", "month"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("int").alias("months_since"), "cohort_customers", customers.alias("active_customers"),
        share.cast("decimal(38,1)").alias("retention_pct"), F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
    )
