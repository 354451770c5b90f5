"""Column expressions shared by every report.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here calls back into Python per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order status that removes an order from revenue (compared trimmed, any case).
CANCELLED = "cancelled"

# The five order statuses, the five payment methods and the four payment
# statuses the store schema allows, in schema order.
ORDER_STATUSES = ["Pending", "Processing", "Shipped", "Delivered", "Cancelled"]
PAYMENT_METHODS = ["Credit Card", "Debit Card", "UPI", "Net Banking", "Cash on Delivery"]
PAYMENT_STATUSES = ["Pending", "Completed", "Failed", "Refunded"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_status(status: str | Column = "status") -> Column:
    """Status trimmed and lower-cased, for rules that ignore spelling."""
    return F.lower(F.trim(col(status)))


def is_live(status: str | Column = "status") -> Column:
    """An order counts towards revenue unless its status is NULL or cancelled."""
    s = col(status)
    return s.isNotNull() & (normalized_status(s) != F.lit(CANCELLED))


def line_total(quantity: str | Column = "quantity", unit_price: str | Column = "unit_price") -> Column:
    """quantity * unit_price at the price paid, kept as an exact decimal."""
    return col(quantity).cast("decimal(10,0)") * col(unit_price)


def customer_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    return F.concat(col(first), F.lit(" "), col(last))


def month_key(ts: str | Column) -> Column:
    """Calendar month as 'yyyy-MM'."""
    return F.date_format(col(ts), "yyyy-MM")


def as_decimal(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    return col(c).cast(f"decimal({precision},{scale})")


def unscaled(c: str | Column, scale: int = 2) -> Column:
    """The exact integer behind a decimal of the given scale (cents for money)."""
    return (col(c) * F.lit(10**scale)).cast("long")


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating towards zero, on longs."""
    return F.call_function("div", a, b)


def half_up_div(num: str | Column, den: str | Column, scale: int = 2, precision: int = 18,
                num_scale: int = 0) -> Column:
    """num / den rounded half away from zero to `scale` decimals, exactly.

    `num` and `den` are integral columns; `num` may carry an implied scale
    (`num_scale`, e.g. 2 for cents). The rounding is done on integers, so a
    mean such as 1.2349999995 never rounds up through an intermediate scale.
    They have 38 digits, so that totals of any store fit. NULL when `den` is 0
    or NULL.
    """
    n = col(num).cast("decimal(38,0)")
    d = col(den).cast("decimal(38,0)")
    shift = scale - num_scale
    if shift >= 0:
        n = n * F.lit(10**shift)
    else:
        d = d * F.lit(10 ** (-shift))
    q = int_div(F.abs(n) * 2 + F.abs(d), F.nullif(F.abs(d) * 2, F.lit(0)))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    value = signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-scale))
    return F.when(d != 0, value.cast(f"decimal({precision},{scale})"))


def mean_half_up(total: str | Column, count: str | Column, scale: int = 2, precision: int = 18,
                 total_scale: int = 2) -> Column:
    """Mean from an exact decimal total and a row count, rounded half-up."""
    return half_up_div(unscaled(total, total_scale), count, scale, precision, num_scale=total_scale)


def pct(part: str | Column, whole: str | Column, scale: int = 2, precision: int = 7) -> Column:
    """100 * part / whole for integer counts, rounded half-up; NULL on a zero whole."""
    return half_up_div(col(part).cast("decimal(38,0)") * 100, whole, scale, precision)


def money_pct(part: str | Column, whole: str | Column, scale: int = 2, precision: int = 7) -> Column:
    """100 * part / whole for two money amounts (scale 2), rounded half-up."""
    return half_up_div(unscaled(part).cast("decimal(38,0)") * 100, unscaled(whole), scale, precision)


def stock_status(stock: str | Column = "stock") -> Column:
    """Severity label for a low stock level."""
    s = col(stock)
    return (F.when(s == 0, F.lit("OUT OF STOCK"))
            .when(s <= 5, F.lit("CRITICAL"))
            .otherwise(F.lit("LOW")))


def spend_tier(spend: str | Column, labels: tuple[str, str, str] = ("High Value", "Medium Value", "Low Value")) -> Column:
    """Three spend tiers: from 10,000, from 5,000, and below."""
    s = col(spend)
    return (F.when(s >= 10000, F.lit(labels[0]))
            .when(s >= 5000, F.lit(labels[1]))
            .otherwise(F.lit(labels[2])))


def price_band(price: str | Column = "price") -> Column:
    """Right-closed price bands cut at 300, 500 and 700."""
    p = col(price)
    return (F.when(p <= 300, F.lit("Budget (<300)"))
            .when(p <= 500, F.lit("Mid (300-500)"))
            .when(p <= 700, F.lit("Premium (500-700)"))
            .otherwise(F.lit("Luxury (700+)")))


PRICE_BANDS = ["Budget (<300)", "Mid (300-500)", "Premium (500-700)", "Luxury (700+)"]
