"""The operators of this package applied to a folder of tables.

Every job takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet`` whole.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickwise.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from clickwise.llm.exact_search import build_index, search_index
from clickwise.llm.length_buckets import pack_batches, word_count
from clickwise.llm.merkle_manifest import fold_proof, merkle_proofs, proof_digest, row_digest
from clickwise.llm.near_duplicates import near_duplicates
from clickwise.llm.near_vectors import near_vectors
from clickwise.llm.personal_data import find_personal_data
from clickwise.llm.source_mixing import mix_sources
from clickwise.llm.suffix_tree import score_texts
from clickwise.llm.token_files import read_token_files, write_token_files
from clickwise.llm.toxicity import predict_categories, train_toxicity_chain
from clickwise.llm.whitening import fit_whitening, integer_vector, whiten
from clickwise.workspace import new_run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Visits ``(doc_id, source, n_tokens, pass, order)`` of a mixture in which no source repeats more than twice."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("n_tokens"))
    mixed = mix_sources(docs, length=F.col("n_tokens"), max_passes=2.0)
    return mixed.withColumnsRenamed({"_pass": "pass", "_order": "order"})


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def length_bucket_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's length bucket, batch and slot."""
    return pack_batches(_table(spark, folder, "documents"))


TOXICITY_CATEGORIES = ("low_quality", "toxic")


def _toxicity_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Category probabilities of ``docs`` by a chain trained on their labelled part."""
    marked = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = train_toxicity_chain(docs, marked, TOXICITY_CATEGORIES)
    return predict_categories(docs, chain, TOXICITY_CATEGORIES)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's category probabilities and whether it is rejected as toxic."""
    scored = _toxicity_of(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scored.withColumn("rejected", F.col("p_toxic") > 0.5)


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into token files under the shared folder and read them back.

    The tokenizer file lies in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    manifest = write_token_files(_table(spark, folder, "documents"), new_run_dir(spark, "tokens"), tokenizer, end_id=2)
    return read_token_files(manifest, with_ids=False)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near copies (five-word shingles, similarity 0.8 or more) and number of links."""
    return near_duplicates(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of links at cosine 0.95 and its component."""
    return near_vectors(_table(spark, folder, "embeddings"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probabilities of all documents; a seventh is held out from training, by a hash of the identifier."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's personal data: regular entities and those found by context."""
    return find_personal_data(_table(spark, folder, "documents"))


def verified_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof in a Merkle tree by source, tried on the document or on a changed copy.

    A fifth of the documents, by a hash of the identifier, is presented with its
    capital letters lowered; those that had any must fail.
    """
    docs = _table(spark, folder, "documents")
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    head = ["doc_id", "source", "lang", "n_chars"]
    leaf = row_digest([*head, "text"])
    leaves = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(changed, row_digest([*head, lowered])).alias("presented"))
    proofs = merkle_proofs(leaves, "doc_id", "source")
    folded = fold_proof(F.coalesce("presented", "leaf"), F.col("path"))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading principal components, in units of 1/256.

    ``deviation`` is the exact squared distance from the mean, times ``n`` squared;
    it is null where a long can't hold it.
    """
    vectors = _table(spark, folder, "embeddings").select("vec_id", integer_vector("embedding", 256).alias("x")).where("x is not null")
    fitted = fit_whitening(vectors, "x")
    total = F.lit([int(s) for s in fitted.sums]).cast("array<long>")
    apart = F.zip_with("x", total, lambda x, s: F.try_subtract(F.try_multiply(F.lit(fitted.n), F.coalesce(x, F.lit(0))), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda sum_, d: F.try_add(sum_, F.try_multiply(d, d)))
    explained = F.lit([float(e) for e in fitted.explained]).cast("array<double>")
    rows = whiten(vectors.withColumn("deviation", deviation), fitted, "x")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(fitted.identity_error).alias("identity_error"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others, in units of 1/64 a component."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", integer_vector("embedding", 64).alias("x"))
    found = search_index(build_index(vectors, "vec_id", "x"), vectors.where("vec_id % 20 = 0"), "vec_id", "x", k=20)
    return found.withColumnRenamed("id", "vec_id")


# Stages of a corpus pipeline: ``docs`` is what the stage before kept.


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the toxicity chain does not reject. It learns from the labelled part of ``docs``."""
    scored = _toxicity_of(docs, _table(spark, folder, "labels"))
    rejected = scored.where("p_toxic > 0.5").select(F.col("doc_id").alias("_rejected")).distinct()
    return docs.join(rejected, F.col("doc_id") == F.col("_rejected"), "left_anti")


def without_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every text."""
    return drop_exact_duplicates(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every class of near copies."""
    dropped = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, F.col("doc_id") == F.col("_dropped"), "left_anti")


def with_mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return mix_sources(docs, max_passes=2.0).drop("_pass", "_order")


def in_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's length bucket, batch and slot."""
    return pack_batches(docs)
