"""Declared schemas of the raw inputs.

Readers bind these by column name, so extra or reordered columns in a source
never shift values into the wrong field.
"""

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

REQUEST_COUNTS = StructType(
    [
        StructField("balancer", StringType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("value", DoubleType()),
        StructField("received_at", TimestampNTZType()),
    ]
)

SUBMITTED_FORECASTS = StructType(
    [
        StructField("forecast_id", LongType()),
        StructField("balancer", StringType()),
        StructField("model", StringType()),
        StructField("origin", TimestampNTZType()),
        StructField("ts", TimestampNTZType()),
        StructField("yhat", DoubleType()),
        StructField("submitted_at", TimestampNTZType()),
    ]
)

RETAIL_COLUMNS = [
    "invoice",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "price",
    "customer_id",
    "country",
]

RETAIL_LINES = StructType(
    [
        StructField("invoice", StringType()),
        StructField("stock_code", StringType()),
        StructField("description", StringType()),
        StructField("quantity", LongType()),
        StructField("invoice_date", TimestampNTZType()),
        StructField("price", DoubleType()),
        StructField("customer_id", LongType()),
        StructField("country", StringType()),
        StructField("sheet", StringType()),
    ]
)

# Measures of a meter reading, in input order; all arrive as text.
POWER_MEASURES = [
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
]

POWER_READINGS = StructType(
    [StructField("meter", StringType()), StructField("date", StringType()), StructField("time", StringType())]
    + [StructField(m, StringType()) for m in POWER_MEASURES]
)
