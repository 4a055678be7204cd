"""Fixed schemas of the landing text, the stored transactions table and the reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten CSV fields, bound by position.
TEXT_FIELDS = [
    "transaction_id", "agent_name", "amount", "status", "created_at",
    "updated_at", "lat", "lon", "email", "phone_number",
]

# Staged records: provenance (file, line) plus the ten text fields.
LANDING_SCHEMA = T.StructType(
    [T.StructField("file_id", T.LongType(), False), T.StructField("line_no", T.LongType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in TEXT_FIELDS]
)

CSV_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in TEXT_FIELDS])

STORE_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType(), True),
    T.StructField("agent_name", T.StringType(), True),
    T.StructField("amount", T.DecimalType(12, 2), True),
    T.StructField("status", T.StringType(), True),
    T.StructField("created_at", T.TimestampNTZType(), True),
    T.StructField("updated_at", T.TimestampNTZType(), True),
    T.StructField("lat", T.DecimalType(9, 6), True),
    T.StructField("lon", T.DecimalType(9, 6), True),
    T.StructField("email", T.StringType(), True),
    T.StructField("phone_number", T.StringType(), True),
])

STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]

# Character limits of the stored text columns (VARCHAR lengths of the stored schema).
TEXT_LIMITS = {
    "transaction_id": 50,
    "agent_name": 100,
    "status": 10,
    "created_at": 30,
    "updated_at": 30,
    "email": 100,
    "phone_number": 20,
}

# Numeric text columns: (precision, scale) of the stored decimal.
NUMERIC_TYPES = {
    "amount": (12, 2),
    "lat": (9, 6),
    "lon": (9, 6),
}
