"""Fixed schemas of the raw drops.

Orders, the catalog and clickstream are read with a fixed schema; customer drops are
read as all text. ``batch_date`` is the landing day of the drop that carried a row:
it is a column of the stored raw tables and a folder level of the landing zone.
"""

from pyspark.sql import types as T

ORDER_FIELDS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("order_timestamp", T.StringType()),
])

PRODUCT_FIELDS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("base_price", T.DoubleType()),
])

CUSTOMER_FIELDS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("tier", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("updated_at", T.StringType()),
])

CLICK_FIELDS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("referral_source", T.StringType()),
    T.StructField("event_timestamp", T.StringType()),
])

BATCH_DATE = T.StructField("batch_date", T.DateType())


def with_batch_date(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [BATCH_DATE])


RAW_ORDERS = with_batch_date(ORDER_FIELDS)
RAW_CUSTOMERS = with_batch_date(CUSTOMER_FIELDS)
RAW_CLICKS = with_batch_date(CLICK_FIELDS)
PRODUCT_CATALOG = PRODUCT_FIELDS
CATALOG_CHANGES = with_batch_date(T.StructType([*PRODUCT_FIELDS.fields, T.StructField("valid_from", T.StringType())]))

# Dataset names of the landing zone and the raw table each one carries.
DATASETS = {
    "orders": ("raw_orders", ORDER_FIELDS),
    "customers": ("customer_snapshots", CUSTOMER_FIELDS),
    "clickstream": ("click_events", CLICK_FIELDS),
    "products": ("product_catalog", PRODUCT_FIELDS),
}
