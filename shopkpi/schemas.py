"""Declared schemas of the inputs and outputs, and the positional names used to bind them."""

from pyspark.sql import types as T

SHOP_COLUMNS = ("shop_id", "shop_name", "currency")
COST_COLUMNS = ("date", "shop_id", "adv_cost_local_currency")

SHOPS = T.StructType([
    T.StructField("shop_id", T.LongType()),
    T.StructField("shop_name", T.StringType()),
    T.StructField("currency", T.StringType()),
])

ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("revenue_before_discount", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("discount_currency", T.StringType()),
    T.StructField("exported_at", T.TimestampNTZType()),
])

AD_COSTS = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("adv_cost_local_currency", T.DoubleType()),
])

RATE_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("currencies", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("payload", T.StringType()),
])

# Orders decoded from workbooks: the header-bound columns, in output order.
WORKBOOK_ORDERS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("revenue_before_discount", T.DoubleType()),
    T.StructField("discount", T.DoubleType()),
    T.StructField("discount_currency", T.StringType()),
])

WORKBOOK_COSTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("shop_id", T.LongType()),
    T.StructField("adv_cost_local_currency", T.DoubleType()),
])

RATES = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("conversion_rate", T.DoubleType()),
    T.StructField("base_currency", T.StringType()),
])

REPORT_COLUMNS = (
    "date", "country", "product_category", "total_revenue_by_category", "exchange_rate",
    "total_revenue", "crr", "revenue_share_per_category_after_discount", "base_currency",
)

REPORT = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("country", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("total_revenue_by_category", T.DoubleType()),
    T.StructField("exchange_rate", T.DoubleType()),
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("crr", T.DoubleType()),
    T.StructField("revenue_share_per_category_after_discount", T.DoubleType()),
    T.StructField("base_currency", T.StringType()),
])

ENRICHED_COLUMNS = (
    "date", "shop_id", "order_id", "line_no", "sku", "quantity", "exported_at",
    "product_category", "revenue_before_discount", "discount", "discount_currency",
    "shop_name", "currency", "country", "conversion_rate", "discount_eur",
    "adv_cost_local_currency", "adv_cost_eur", "total_revenue",
)
