"""Column names and schemas of the transaction tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine positional fields of a record line, in file order.  The first name
# keeps the misspelling of the delivered files' header.
RAW_FIELDS = [
    "tranaction_id",
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_time_seconds",
    "tx_time_days",
    "tx_fraud",
    "tx_fraud_scenario",
]

# Integer fields of the analysis view (everything numeric except the amount).
ANALYSIS_INT_FIELDS = [
    "tranaction_id",
    "customer_id",
    "terminal_id",
    "tx_time_seconds",
    "tx_time_days",
    "tx_fraud",
    "tx_fraud_scenario",
]

# Numeric columns of the analysis view, in raw field order.
ANALYSIS_NUMERIC_FIELDS = [
    "tranaction_id",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_time_seconds",
    "tx_time_days",
    "tx_fraud",
    "tx_fraud_scenario",
]

# Clean table columns, in output order; the renamed id comes last.
CLEAN_COLUMNS = [
    "tx_datetime",
    "customer_id",
    "terminal_id",
    "tx_amount",
    "tx_time_seconds",
    "tx_fraud_scenario",
    "transaction_id",
    "source_file",
]

LINES_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

RAW_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in RAW_FIELDS]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField("tx_datetime", T.TimestampNTZType()),
        T.StructField("customer_id", T.IntegerType()),
        T.StructField("terminal_id", T.IntegerType()),
        T.StructField("tx_amount", T.DoubleType()),
        T.StructField("tx_time_seconds", T.IntegerType()),
        T.StructField("tx_fraud_scenario", T.ShortType()),
        T.StructField("transaction_id", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# Customer id that the feeds use for an unknown customer.
UNKNOWN_CUSTOMER = -999999
