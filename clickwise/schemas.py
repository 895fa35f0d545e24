"""Spark schemas shared by the operators."""

from pyspark.sql import types as T

# One sparse feature: a 64-bit id (slot in the high 32 bits) and its value.
FEATURE = T.StructType([T.StructField("id", T.LongType()), T.StructField("value", T.DoubleType())])
FEATURES = T.ArrayType(FEATURE)

# A named feature as written by the upstream feature service.
NAMED_FEATURE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("value", T.DoubleType()),
    ]
)
NAMED_FEATURES = T.ArrayType(NAMED_FEATURE)

# Learner state of one feature.
MODEL_SCHEMA = T.StructType(
    [
        T.StructField("feature_id", T.LongType()),
        T.StructField("w", T.DoubleType()),
        T.StructField("z", T.DoubleType()),
        T.StructField("n", T.DoubleType()),
    ]
)

SHARD_STATE_SCHEMA = T.StructType([T.StructField("shard", T.IntegerType())] + MODEL_SCHEMA.fields)

# The six columns of the impression log that sample building needs.
LOG_COLUMNS = ["request_id", "pos", "item_feat", "user_feat", "action_type", "date"]

METRIC_COLUMNS = ["auc", "oe", "mae", "oe_compat", "mae_compat", "n_pos", "n_neg"]
