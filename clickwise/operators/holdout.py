"""Train on one split and report held-out quality in one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.metrics import evaluate_scored
from clickwise.operators.scoring import predict
from clickwise.operators.training import fit_sharded
from clickwise.params import FtrlParams
from clickwise.schemas import METRIC_COLUMNS


def fit_and_evaluate(
    train_sharded: DataFrame,
    test: DataFrame,
    params: FtrlParams,
    init_model: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Train on ``train_sharded`` (``shard``, ``ord``, ``label``, ``features``) and score ``test``.

    Returns ``(model, report)``; the report row holds ``n_train``,
    ``n_features`` (model rows), ``n_nonzero`` (``w != 0``) and the metrics
    of the model on ``test``. Each part is an aggregate joined on a constant
    key of its single row.
    """
    model = fit_sharded(train_sharded, params, init_model)
    n_train = train_sharded.agg(F.count(F.lit(1)).alias("n_train")).withColumn("_cw_one", F.lit(1))
    size = model.agg(
        F.count(F.lit(1)).alias("n_features"),
        F.coalesce(F.sum((F.col("w") != 0).cast("bigint")), F.lit(0)).alias("n_nonzero"),
    ).withColumn("_cw_one", F.lit(1))
    metrics = evaluate_scored(predict(test.select("label", "features"), model)).withColumn("_cw_one", F.lit(1))
    report = n_train.join(size, "_cw_one").join(metrics, "_cw_one").select(
        "n_train", "n_features", "n_nonzero", *METRIC_COLUMNS
    )
    return model, report
