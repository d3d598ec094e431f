"""Column layout of purchase rows, landing lines and code lists."""

from pyspark.sql import types as T

# The nine fields of a purchase line, in file and table order.
PURCHASE_COLUMNS = [
    "txn_ts",
    "customer_id",
    "age_group",
    "area",
    "field_4",
    "product_id",
    "qty",
    "cost",
    "sales",
]

TEXT_COLUMNS = ["customer_id", "age_group", "area", "field_4", "product_id"]
MEASURE_COLUMNS = ["qty", "cost", "sales"]

PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("txn_ts", T.TimestampNTZType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("age_group", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("field_4", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("cost", T.LongType()),
        T.StructField("sales", T.LongType()),
    ]
)

# One row per physical line of a landing file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

# Bucket codes of the bucketed reports.
CODE_LIST_SCHEMA = T.StructType(
    [
        T.StructField("list_name", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("catch_all", T.BooleanType()),
    ]
)

FIELD_SEPARATOR = ";"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

PURCHASE_TABLE = "retail_txn"
LINE_TABLE = "txn_lines"
CODE_LIST_TABLE = "code_lists"

AGE_LIST = "age_group"
AREA_LIST = "area"
