"""starloom: a Spark-native order-line warehouse.

It turns flat supply-chain order lines into a staging table, a star schema (five dimensions and
an order-line fact) and three aggregate marts, checks the result for duplicate keys, join fan-out
and broken references, and answers delivery, profitability and revenue questions. Every step is a
function from DataFrames to a DataFrame, so Catalyst plans the whole chain and Spark runs it on
however many executors the cluster has.
"""

__version__ = "0.1.0"
