"""Exact deduplication as a stateful stream that never forgets a text.

Arriving documents are reduced to a digest of their text, their identifier and
a locator of the content, and appended to a folder that a stream reads. The
stream keeps one state row per digest in RocksDB, without expiry: how often the
text arrived, and which document stays. Later arrivals continue the same state,
so a corpus can grow batch by batch. Where a digest arrived more than once, the
full texts are compared byte by byte before the documents count as copies.

Everything is built-in DataFrame work; no Python runs on the executors.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwise.workspace import cut_lineage, new_run_dir

_STORE = "spark.sql.streaming.stateStore."
_STATE_SETTINGS = {
    _STORE + "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    _STORE + "rocksdb.changelogCheckpointing.enabled": "true",
    # Each partition has a store; preallocated logs would take megabytes in every one.
    _STORE + "rocksdb.allowFAllocate": "false",
}
_SALTS = 64


def normal_text(text: Column) -> Column:
    """The text without white space (``\\x20`` and ``\\x09-\\x0D``); null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", "")


def sha256_digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _rank(n_chars: str, doc_id: str) -> Column:
    """Greatest for the longest original text, then the smallest id; null ids come last."""
    return F.struct(F.col(n_chars).alias("n_chars"), (-F.col(doc_id)).alias("order"), F.col("locator"))


def record_arrivals(
    docs: DataFrame, state_dir: str, id_col: str, text_col: str, digest: Callable[[Column], Column]
) -> None:
    """Append digest, identifier, length and content locator of every document to the stream's input."""
    try:
        place = F.concat_ws(":", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string"))
        located = docs.withColumn("_locator", place)
    except AnalysisException:  # not read straight from files: the identifier is the locator
        located = docs.withColumn("_locator", F.col(id_col).cast("string"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    located.select(
        F.col(id_col).cast("long").alias("doc_id"),
        digest(normal_text(F.col(text_col))).alias("digest"),
        F.char_length(text).cast("long").alias("n_chars"),
        F.col("_locator").alias("locator"),
    ).write.mode("append").parquet(os.path.join(state_dir, "arrivals"))


def update_index(spark, state_dir: str) -> None:
    """Run the stream over all arrivals not yet seen and store the state rows that changed."""
    arrivals = os.path.join(state_dir, "arrivals")
    schema = spark.read.parquet(arrivals).schema
    keyed = (
        spark.readStream.schema(schema)
        .parquet(arrivals)
        .groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.max(_rank("n_chars", "doc_id")).alias("keeper"))
    )
    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)

    def store(changed: DataFrame, epoch: int) -> None:
        changed.write.mode("overwrite").parquet(os.path.join(state_dir, "index", f"epoch={epoch}"))

    try:
        query = (
            keyed.writeStream.outputMode("update")
            .foreachBatch(store)
            .option("checkpointLocation", os.path.join(state_dir, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _index(spark, state_dir: str) -> DataFrame:
    """The latest state row of every digest; counts and ranks only ever grow."""
    return (
        spark.read.parquet(os.path.join(state_dir, "index"))
        .groupBy("digest")
        .agg(F.max("group_size").alias("group_size"), F.max("keeper").alias("keeper"))
        .select("digest", "group_size", (-F.col("keeper.order")).alias("keep_id"))
    )


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    state_dir: str | None = None,
    digest: Callable[[Column], Column] = sha256_digest,
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical without white space. Of equal
    texts the longest original stays, then the smallest identifier. Null texts
    equal empty ones. Rows that share an identifier and a text are both
    reported and count twice in ``group_size``; a null identifier stays only
    when its whole group has none. Other columns of ``docs`` are ignored; an
    empty table gives an empty result.

    With a ``state_dir`` of earlier calls, ``docs`` are new arrivals: they are
    checked against everything seen before, and one row per arrival of every
    call is returned. ``docs`` must then hold the text of earlier arrivals too
    for the byte comparison to cover them.
    """
    spark = docs.sparkSession
    state_dir = state_dir or new_run_dir(spark, "exact-dedup")
    record_arrivals(docs, state_dir, id_col, text_col, digest)
    update_index(spark, state_dir)
    arrivals = spark.read.parquet(os.path.join(state_dir, "arrivals")).select("doc_id", "digest", "n_chars")
    joined = arrivals.join(_index(spark, state_dir), "digest")

    hits = joined.where("group_size > 1").select(F.col("doc_id").alias("_hit_id"), F.col("digest").alias("_digest"))
    texts = docs.select(F.col(id_col).cast("long").alias("_id"), normal_text(F.col(text_col)).alias("_text"))
    compared = (
        texts.join(hits.distinct(), F.col("_id") == F.col("_hit_id"))
        .where(digest(F.col("_text")) == F.col("_digest"))
        .withColumn("_salt", F.pmod(F.xxhash64("_id"), F.lit(_SALTS)))
        .groupBy("_digest", "_salt")
        .agg(F.min("_text").alias("low"), F.max("_text").alias("high"))
        .groupBy("_digest")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    clashes = cut_lineage(compared.where("low <> high").select("_digest"))
    same = joined.select("doc_id", "keep_id", "group_size", "digest")
    if not clashes.isEmpty():
        same = same.join(clashes, F.col("digest") == F.col("_digest"), "left_anti").unionByName(
            _by_full_text(docs, clashes, id_col, text_col, digest)
        )
    return same.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _by_full_text(
    docs: DataFrame, clashes: DataFrame, id_col: str, text_col: str, digest: Callable[[Column], Column]
) -> DataFrame:
    """Group by the whole text the documents whose digest stands for different texts."""
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        normal_text(F.col(text_col)).alias("full"),
        F.char_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long").alias("n_chars"),
        F.lit("").alias("locator"),
    )
    texts = texts.withColumn("digest", digest(F.col("full"))).join(clashes, F.col("digest") == F.col("_digest"), "left_semi")
    groups = texts.groupBy("full").agg(F.count("*").alias("group_size"), F.max(_rank("n_chars", "doc_id")).alias("keeper"))
    return texts.join(groups, "full").select("doc_id", (-F.col("keeper.order")).alias("keep_id"), "group_size", "digest")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns.

    Rows that share an identifier and a text stay or go together.
    """
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return docs.join(kept, F.col(id_col).cast("long").eqNullSafe(F.col("_kept_id")), "left_semi")
