"""Exact decimal arithmetic for order amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount(unitprice: str = "unitprice", discount: str = "unitpricediscount", qty: str = "orderqty") -> Column:
    """unitprice x (1 - discount) x qty, exact.

    The operands are narrowed so that Spark never has to drop fraction digits:
    DECIMAL(19,4) x DECIMAL(7,4) x DECIMAL(10,0) has 38 digits with scale 8,
    which holds every product of the inputs without rounding. Under ANSI mode
    an out-of-range discount fails the cast instead of losing precision.
    """
    price = F.col(unitprice).cast("decimal(19,4)")
    net = (F.lit(1) - F.col(discount)).cast("decimal(7,4)")
    units = F.col(qty).cast("decimal(10,0)")
    return price * net * units


def round_money(total: Column, scale: int = 2) -> Column:
    """Round half up to ``scale`` decimals as DECIMAL(38, scale)."""
    return F.round(total, scale).cast(f"decimal(38,{scale})")
