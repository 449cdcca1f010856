"""Column names, types and feature roles of the policy tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 21 columns of a policy, in table order, with their typed-table types.
POLICY_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("annual_income", T.DoubleType()),
    ("marital_status", T.StringType()),
    ("number_of_dependents", T.IntegerType()),
    ("education_level", T.StringType()),
    ("occupation", T.StringType()),
    ("health_score", T.DoubleType()),
    ("location", T.StringType()),
    ("policy_type", T.StringType()),
    ("previous_claims", T.IntegerType()),
    ("vehicle_age", T.DoubleType()),
    ("credit_score", T.DoubleType()),
    ("insurance_duration", T.DoubleType()),
    ("policy_start_date", T.TimestampType()),
    ("customer_feedback", T.StringType()),
    ("smoking_status", T.StringType()),
    ("exercise_frequency", T.StringType()),
    ("property_type", T.StringType()),
    ("premium_amount", T.DoubleType()),
]

POLICY_COLUMNS = [name for name, _ in POLICY_FIELDS]
POLICY_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in POLICY_FIELDS])

# Numeric columns of the typed table, id included, in table order.
NUMERIC_COLUMNS = [n for n, t in POLICY_FIELDS if isinstance(t, T.NumericType)]
# Text columns of the typed table, in table order.
TEXT_COLUMNS = [n for n, t in POLICY_FIELDS if isinstance(t, T.StringType)]

# Columns whose loaded values are whole numbers.
WHOLE_NUMBER_COLUMNS = ["id", "age", "number_of_dependents", "previous_claims"]
# Columns the bulk load stores as decimal(10,0): a bare DECIMAL declaration.
DECIMAL_COLUMNS = ["annual_income", "health_score", "credit_score",
                   "insurance_duration", "premium_amount"]

# Feature roles of the premium model.
NUMERIC_FEATURES = ["age", "annual_income", "number_of_dependents", "health_score",
                    "previous_claims", "vehicle_age", "credit_score",
                    "insurance_duration"]
ORDINAL_FEATURES = ["customer_feedback", "education_level", "occupation", "location",
                    "policy_type", "property_type", "exercise_frequency"]
NOMINAL_FEATURES = ["gender", "marital_status", "smoking_status", "policy_start_date"]
TARGET = "premium_amount"
KEY = "id"

# Columns read by the portfolio reports.
REPORT_COLUMNS = ["id", "premium_amount", "previous_claims", "insurance_duration",
                  "policy_type", "property_type", "location"]
SEGMENT_KEYS = ["policy_type", "location"]

# Quote requests: key and request time, then the policy columns age..property_type.
QUOTE_COLUMNS = ["quote_id", "requested_at"] + POLICY_COLUMNS[1:-1]

# Text written in place of a missing value by common exports.
MISSING_WORDS = ["NA", "N/A", "nan", "null", "None"]
