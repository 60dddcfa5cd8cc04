"""Removing personal data from the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wharf.functions.binary import override_types
from wharf.jobs.common import read, run_database
from wharf.operators.erasure import erase_lapsed_customers
from wharf.sources import warehouse

# Customers without an order since then have lapsed.
LAPSED_BEFORE = "2023-01-01 00:00:00"

ERASURE_SQL = """
WITH o AS (SELECT *, max(orderdate) OVER (PARTITION BY customerid) < TIMESTAMP '2023-01-01 00:00:00' AS lapsed FROM order_header),
a AS (SELECT id FROM (SELECT billtoaddressid AS id, lapsed FROM o UNION ALL SELECT shiptoaddressid, lapsed FROM o)
      GROUP BY id HAVING bool_and(lapsed))
SELECT 'order_header' AS table_name, salesorderid AS row_id FROM o WHERE lapsed
UNION ALL SELECT 'address', addressid FROM address WHERE addressid IN (SELECT id FROM a)
"""


def personal_data_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Load orders and addresses, erase the data of lapsed customers and return the log of the rows concerned."""
    db = run_database(spark, "wh")
    for name in ("order_header", "address"):
        warehouse.load(override_types(read(spark, folder, name), binary="hex"), f"{db}.{name}", "errorifexists")
    return erase_lapsed_customers(spark, f"{db}.order_header", f"{db}.address", f"{db}.erased", LAPSED_BEFORE)
