"""Ordered batches of training files, and samples tagged with their batch.

Training proceeds batch by batch: all passes over one batch finish before the
next batch starts, and the model is carried forward. Only regular, non-empty
files take part; folders, empty files and zero-byte markers are skipped. Files
are taken in path order (code-point order). A batch closes when it holds
``files_per_batch`` files, or once its bytes reach ``byte_limit`` (so it may
overshoot by one file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.operators.ordering import with_row_index
from clickwise.operators.sizing import broadcast_if_small


def eligible_files(listing: DataFrame) -> DataFrame:
    return listing.where(~F.col("is_dir") & (F.col("bytes") > 0)).select("path", "bytes")


def plan_file_batches(listing: DataFrame, files_per_batch: int = 1, byte_limit: int | None = None) -> DataFrame:
    """``(path, bytes, batch_id, file_order)`` for every eligible file of a folder listing.

    ``listing`` has ``path``, ``bytes`` and ``is_dir``. With only a file count,
    the batch is ``(position - 1) div files_per_batch`` from a distributed
    ranking. A byte limit makes each boundary depend on the batch before, so
    that case takes the listing through one task in path order, row by row; a
    listing has one small row per file.
    """
    if files_per_batch < 1:
        raise ValueError("files_per_batch must be at least 1")
    files = eligible_files(listing)
    if byte_limit is None:
        ranked = with_row_index(files, ["path"], "_cw_pos")
        return ranked.select(
            "path",
            "bytes",
            ((F.col("_cw_pos") - 1) / F.lit(files_per_batch)).cast("bigint").alias("batch_id"),
            F.pmod(F.col("_cw_pos") - 1, F.lit(files_per_batch)).cast("int").alias("file_order"),
        )
    schema = "path string, bytes bigint, batch_id bigint, file_order int"
    in_order = files.repartition(1).sortWithinPartitions("path")
    return in_order.mapInPandas(_batches_by_size(files_per_batch, int(byte_limit)), schema)


def _batches_by_size(files_per_batch: int, byte_limit: int):
    """Number the batches of files that arrive in order, remembering only the open batch."""

    def number(frames):
        batch, count, size = 0, 0, 0
        for files in frames:
            batches, places = [], []
            for length in files["bytes"]:
                if count >= files_per_batch or (count and size >= byte_limit):
                    batch, count, size = batch + 1, 0, 0
                batches.append(batch)
                places.append(count)
                count, size = count + 1, size + length
            yield files.assign(batch_id=batches, file_order=places)

    return number


def tag_batches(samples: DataFrame, plan: DataFrame) -> DataFrame:
    """Attach ``batch_id`` to samples by their ``path``; samples of ineligible files drop out.

    The plan has one row per file; it is broadcast unless a count shows it too
    large, in which case a shuffle join with adaptive skew splitting is used.
    """
    return samples.join(broadcast_if_small(plan.select("path", "batch_id")), "path", "inner")
