"""Status domains and the two meanings of a "sold" order.

The enum value lists are the shop schema's declared domains; comparisons are
exact and case-sensitive, so 'Available' or 'SOLD' fall outside them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared enum domains of the shop schema.
CAR_STATUS = ("available", "reserved", "sold", "in_transit")
ORDER_STATUS = ("pending_confirmation", "confirmed", "processing", "shipped", "completed", "cancelled")
PAYMENT_STATUS = ("pending", "paid", "partially_paid", "refunded", "failed")
ORDER_ITEM_STATUS = ("allocated", "out_of_stock", "cancelled")
CUSTOMS_DOCUMENTATION_STATUS = ("pending", "in_progress", "completed", "requires_attention")
TRANSACTION_STATUS = ("pending", "completed", "failed", "cancelled", "refunded")
DELIVERY_STATUS = ("in_transit", "delayed", "delivered", "pending_pickup", "returned")

# Sales, revenue and RFM leave out only exactly 'cancelled' orders.
SALES_EXCLUDED = ("cancelled",)
# The funnel and abandoned-cart reports also leave out orders still
# waiting for confirmation.
FUNNEL_EXCLUDED = ("cancelled", "pending_confirmation")


def kept_order(status: Column, excluded=SALES_EXCLUDED) -> Column:
    """True for an order whose status is not one of ``excluded`` (exact match)."""
    return ~status.isin(*excluded)


def money_zero() -> Column:
    return F.lit(0).cast("decimal(25,2)")
