"""Column names, declared types and the feature spec of the call tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The twenty call features in table order, with their declared Spark types.
FEATURE_TYPES: tuple[tuple[str, T.DataType], ...] = (
    ("age", T.LongType()),
    ("job", T.StringType()),
    ("marital", T.StringType()),
    ("education", T.StringType()),
    ("credit_default", T.StringType()),
    ("housing", T.StringType()),
    ("loan", T.StringType()),
    ("contact", T.StringType()),
    ("month", T.StringType()),
    ("day_of_week", T.StringType()),
    ("duration", T.LongType()),
    ("campaign", T.LongType()),
    ("pdays", T.LongType()),
    ("previous", T.LongType()),
    ("poutcome", T.StringType()),
    ("emp_var_rate", T.DoubleType()),
    ("cons_price_idx", T.DoubleType()),
    ("cons_conf_idx", T.DoubleType()),
    ("euribor3m", T.DoubleType()),
    ("nr_employed", T.LongType()),
)

FEATURES: tuple[str, ...] = tuple(name for name, _ in FEATURE_TYPES)

# The categorical features, in the order their one-hot blocks are encoded.
CATEGORICAL: tuple[str, ...] = (
    "job", "marital", "education", "credit_default", "housing",
    "loan", "contact", "month", "day_of_week", "poutcome",
)

NUMERIC: tuple[str, ...] = tuple(c for c in FEATURES if c not in CATEGORICAL)

KEY = "row_id"
LABEL = "y"

# The header list of the original bank-marketing table: the twenty features
# in table order, then the label.
REFERENCE_HEADER: tuple[str, ...] = FEATURES + (LABEL,)


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONTACT_HISTORY_SCHEMA = _struct(
    (("row_id", T.LongType()), ("client_ref", T.StringType()),
     ("campaign_code", T.StringType()), ("called_at", T.TimestampNTZType()))
    + FEATURE_TYPES
    + ((LABEL, T.StringType()), ("loaded_at", T.TimestampNTZType()))
)

SCORING_REQUESTS_SCHEMA = _struct(
    (("request_id", T.LongType()), ("client_ref", T.StringType()),
     ("channel", T.StringType()), ("requested_at", T.TimestampNTZType()),
     ("received_at", T.TimestampNTZType()))
    + FEATURE_TYPES
    + ((LABEL, T.StringType()),)
)

OUTCOME_UPDATES_SCHEMA = _struct((
    ("update_id", T.LongType()), ("row_id", T.LongType()), ("y", T.StringType()),
    ("source", T.StringType()), ("reported_at", T.TimestampNTZType()),
    ("received_at", T.TimestampNTZType()),
))

REQUEST_OUTCOMES_SCHEMA = _struct((
    ("outcome_id", T.LongType()), ("request_id", T.LongType()), ("y", T.StringType()),
    ("reported_at", T.TimestampNTZType()), ("received_at", T.TimestampNTZType()),
))

MODEL_OUTPUTS_SCHEMA = _struct((
    ("output_id", T.LongType()), ("run_id", T.StringType()), ("row_id", T.LongType()),
    ("y_pred", T.StringType()), ("scored_at", T.TimestampNTZType()),
))

RAW_CSV_LINES_SCHEMA = _struct((
    ("file_name", T.StringType()), ("line_no", T.LongType()), ("line", T.StringType()),
))

FEATURE_ROLES_SCHEMA = _struct((
    ("column_name", T.StringType()), ("role", T.StringType()), ("ordinal", T.IntegerType()),
))

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "contact_history": CONTACT_HISTORY_SCHEMA,
    "scoring_requests": SCORING_REQUESTS_SCHEMA,
    "outcome_updates": OUTCOME_UPDATES_SCHEMA,
    "request_outcomes": REQUEST_OUTCOMES_SCHEMA,
    "model_outputs": MODEL_OUTPUTS_SCHEMA,
    "raw_csv_lines": RAW_CSV_LINES_SCHEMA,
    "feature_roles": FEATURE_ROLES_SCHEMA,
}


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns are the key, the label and the two feature groups.

    Numeric features pass through as doubles; categorical ones are one-hot
    encoded.  The encoded vector holds the numeric slots first, then one block
    per categorical column, both in the order given here.
    """

    key: str = KEY
    label: str = LABEL
    numeric: tuple[str, ...] = NUMERIC
    categorical: tuple[str, ...] = CATEGORICAL

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    def to_json(self) -> dict:
        return {"key": self.key, "label": self.label,
                "numeric": list(self.numeric), "categorical": list(self.categorical)}

    @classmethod
    def from_json(cls, d: dict) -> "FeatureSpec":
        return cls(d["key"], d["label"], tuple(d["numeric"]), tuple(d["categorical"]))


CONTACT_SPEC = FeatureSpec()
