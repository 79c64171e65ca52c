"""Declared column types of the five input tables and of the enriched events.

Money is decimal so that sums, ties and thresholds are exact.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_D = T.DateType()
_MONEY = T.DecimalType(18, 2)

KITCHEN_ORDERS = T.StructType(
    [
        T.StructField("order_id", _S),
        T.StructField("sales_date", _D),
        T.StructField("customer_name", _S),
        T.StructField("product_name", _S),
        T.StructField("category_clean", _S),
        T.StructField("city_clean", _S),
        T.StructField("status_clean", _S),
        T.StructField("quantity", _I),
        T.StructField("price", _MONEY),
        T.StructField("total_sales", _MONEY),
        T.StructField("shipping_fee", _MONEY),
    ]
)

REWARD_OFFERS = T.StructType(
    [
        T.StructField("offers_id", _S),
        T.StructField("offer_type", _S),
        T.StructField("difficulty", _I),
        T.StructField("reward", _I),
        T.StructField("duration", _I),
        T.StructField("channels", _S),
    ]
)

REWARD_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", _S),
        T.StructField("became_member_on", _I),
        T.StructField("gender", _S),
        T.StructField("age", _I),
        T.StructField("income", _I),
    ]
)

REWARD_EVENTS = T.StructType(
    [
        T.StructField("customer_id", _S),
        T.StructField("event", _S),
        T.StructField("value", _S),
        T.StructField("time", _I),
    ]
)

FURNITURE_ORDERS = T.StructType(
    [
        T.StructField("order_id", _S),
        T.StructField("sales_date", _S),
        T.StructField("product_name", _S),
        T.StructField("category", _S),
        T.StructField("status", _S),
        T.StructField("shipping_address", _S),
        T.StructField("price", _MONEY),
        T.StructField("quantity", _I),
        T.StructField("discount", T.DecimalType(18, 4)),
        T.StructField("total_sales", _MONEY),
    ]
)

# Amount keeps 18 decimal places: payload amounts are parsed exactly.
AMOUNT = T.DecimalType(38, 18)

ENRICHED_EVENTS = T.StructType(
    [
        T.StructField("time", _I),
        T.StructField("event", _S),
        T.StructField("customer_id", _S),
        T.StructField("gender", _S),
        T.StructField("age", _I),
        T.StructField("income", _I),
        T.StructField("member_since", _D),
        T.StructField("offer_id", _S),
        T.StructField("amount", AMOUNT),
        T.StructField("offer_type", _S),
        T.StructField("difficulty", _I),
        T.StructField("reward", _I),
        T.StructField("duration", _I),
    ]
)

SCHEMAS = {
    "kitchen_orders": KITCHEN_ORDERS,
    "reward_offers": REWARD_OFFERS,
    "reward_customers": REWARD_CUSTOMERS,
    "reward_events": REWARD_EVENTS,
    "furniture_orders": FURNITURE_ORDERS,
}
