"""Fixed schemas of the records the pipeline moves around.

Nothing is inferred: the deal message, the envelope of the deal topic, the
keyed deal table, the recommendation table and the snapshot record all have
one explicit, all-nullable shape.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eight fields of a deal message on the topic, in the producer's order.
MESSAGE_FIELDS = ["deal_id", "user_id", "item", "retailer", "price", "discount", "timestamp", "url"]

DEAL_MESSAGE = StructType(
    [
        StructField("deal_id", StringType()),
        StructField("user_id", StringType()),
        StructField("item", StringType()),
        StructField("retailer", StringType()),
        StructField("price", DoubleType()),
        StructField("discount", StringType()),
        StructField("timestamp", StringType()),
        StructField("url", StringType()),
    ]
)

# What a message broker source yields for each record.
ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

# Columns of the keyed deal table, keyed on deal_id.
DEAL_TABLE = StructType(
    [
        StructField("deal_id", StringType()),
        StructField("user_id", StringType()),
        StructField("item", StringType()),
        StructField("retailer", StringType()),
        StructField("price", DoubleType()),
        StructField("discount", StringType()),
        StructField("url", StringType()),
        StructField("original_timestamp", StringType()),
        StructField("processed_timestamp", TimestampType()),
    ]
)
DEAL_COLUMNS = [f.name for f in DEAL_TABLE.fields]

RECOMMENDATION_TABLE = StructType(
    [
        StructField("recommendation_id", StringType()),
        StructField("user_id", StringType()),
        StructField("deal_id", StringType()),
        StructField("recommendation_score", DoubleType()),
        StructField("recommendation_timestamp", TimestampType()),
    ]
)

# The ten fields of a snapshot record read by the browsing pages.
SNAPSHOT_FIELDS = [
    "id",
    "retailer",
    "product_name",
    "price",
    "original_price",
    "discount_percentage",
    "product_url",
    "scraped_at",
    "currency",
    "category",
]

# Snapshot files as read back: the discount may be "20%", 20 or "N/A", so it
# is read as text and parsed by ``functions.text.discount_value``.
SNAPSHOT_RECORD = StructType(
    [
        StructField("id", StringType()),
        StructField("retailer", StringType()),
        StructField("product_name", StringType()),
        StructField("price", DoubleType()),
        StructField("original_price", DoubleType()),
        StructField("discount_percentage", StringType()),
        StructField("product_url", StringType()),
        StructField("scraped_at", StringType()),
        StructField("currency", StringType()),
        StructField("category", StringType()),
    ]
)
