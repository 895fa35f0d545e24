"""The layered model: what a batch writes, how layers merge, and what readers see. All rows are made up for the tests."""

import pytest

from clickwise.operators.batch_training import fit_batches
from clickwise.params import FtrlParams
from clickwise.schemas import MODEL_SCHEMA

PARAMS = FtrlParams(alpha=0.15, num_shards=2)
SAMPLE = "label int, features array<struct<id:bigint,value:double>>, path string, rank bigint, batch_id bigint"


def _states(spark, rows):
    return spark.createDataFrame([(i, float(v), float(v), float(v)) for i, v in rows.items()], MODEL_SCHEMA)


def _weights(df):
    return {r.feature_id: r.w for r in df.collect()}


def test_a_used_folder_is_refused(spark, tmp_path):
    samples = spark.createDataFrame([(1, [(3, 1.0)], "a", 1, 0)], SAMPLE)
    model_dir = str(tmp_path / "versions")
    first = _weights(fit_batches(samples, PARAMS, order=["rank"], model_dir=model_dir))
    with pytest.raises(ValueError, match="resume"):
        fit_batches(samples, PARAMS, order=["rank"], model_dir=model_dir)
    assert _weights(fit_batches(samples, PARAMS, order=["rank"], model_dir=model_dir, resume=True)) == first
