"""Sample text format: ``label id:value id:value ...``.

A valid line is a label ``0`` or ``1``, then zero or more ``id:value``
tokens each preceded by exactly one space, then optional trailing spaces.
Ids are 64-bit integers and values finite decimals (``1.0E-4`` allowed).
Blank lines, leading or doubled spaces, tokens without a colon and other
labels are invalid. Parsing is one JVM-side projection: a regular expression
for the shape, then ``split``/``transform``/``try_cast`` for the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickwise.operators.selection import rows_where
from clickwise.operators.sizing import broadcast_if_small

_ID = r"[+-]?[0-9]+"
_VALUE = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# Possessive, so that a line of any length is matched without recursion.
SAMPLE_LINE_PATTERN = rf"^[01](?: {_ID}:{_VALUE})*+ *\z"
_MAX_DOUBLE = 1.7976931348623157e308


def _parsed_features(line: Column) -> Column:
    body = F.regexp_replace(line, " +$", "")
    tokens = F.split(body, " ")
    return F.transform(
        F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0))),
        lambda t: F.struct(
            F.substring_index(t, ":", 1).try_cast("bigint").alias("id"),
            F.substring_index(t, ":", -1).try_cast("double").alias("value"),
        ),
    )


def parse_sample_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse every line, keeping all input columns.

    Adds ``label`` (int), ``features`` (array of ``(id, value)``) and
    ``valid``. Invalid lines keep null ``label`` and ``features``.
    """
    line = F.col(line_col)
    feats = _parsed_features(line)
    # The shape test is its own column so the regular expression runs once per line.
    lines_shaped = lines.withColumn("_cw_shaped", F.coalesce(line.rlike(SAMPLE_LINE_PATTERN), F.lit(False)))
    shaped = F.col("_cw_shaped")
    parsed = lines_shaped.withColumn("_cw_feats", F.when(shaped, feats))
    values_ok = F.forall(
        F.col("_cw_feats"),
        lambda f: f["id"].isNotNull() & f["value"].isNotNull() & (F.abs(f["value"]) <= F.lit(_MAX_DOUBLE)),
    )
    valid = shaped & F.coalesce(values_ok, F.lit(False))
    return parsed.select(
        *[F.col(c) for c in lines.columns],
        F.when(valid, F.substring(line, 1, 1).cast("int")).alias("label"),
        F.when(valid, F.col("_cw_feats")).alias("features"),
        valid.alias("valid"),
    )


def read_samples(
    lines: DataFrame, key_cols: Sequence[str] = ("path", "line_no"), line_col: str = "line"
) -> tuple[DataFrame, DataFrame]:
    """Split a table of sample lines into ``(samples, rejects)``.

    ``samples`` has ``key_cols``, ``label`` and ``features`` for every valid
    line; identical lines stay separate rows. ``rejects`` has ``key_cols`` and
    the raw line of every invalid one. No bias is added here.
    """
    parsed = parse_sample_lines(lines, line_col)
    keys = list(key_cols)
    samples = rows_where(parsed.select(*keys, "label", "features", "valid"), "valid")
    rejects = rows_where(parsed.select(*keys, F.col(line_col).alias("line"), "valid"), "valid", keep=False)
    return samples, rejects


def store_samples(
    lines: DataFrame, path: str, key_cols: Sequence[str] = ("path", "line_no"), line_col: str = "line"
) -> tuple[DataFrame, DataFrame]:
    """Parse every line once and store samples and rejects together under ``path``.

    The table is partitioned by validity, so reading back the samples or the
    rejected lines prunes to one partition and no line is parsed twice.
    Returns ``(samples, rejects)`` as ``read_samples`` does.
    """
    keys = list(key_cols)
    parsed = parse_sample_lines(lines, line_col)
    stored = parsed.select(
        *keys,
        "label",
        "features",
        F.when(~F.col("valid"), F.col(line_col)).alias("line"),
        "valid",
    )
    stored.write.mode("errorifexists").partitionBy("valid").parquet(path)
    back = lines.sparkSession.read.schema(stored.schema).parquet(path)
    samples = back.where(F.col("valid")).select(*keys, "label", "features")
    rejects = back.where(~F.col("valid")).select(*keys, "line")
    return samples, rejects


def sample_line(label: Column | str, features: Column | str) -> Column:
    """The text line of a sample: label, then ``id:value`` tokens, single spaces.

    Doubles are printed by Spark's cast, which reads back as the same double.
    """
    label_c = F.col(label) if isinstance(label, str) else label
    feats_c = F.col(features) if isinstance(features, str) else features
    tokens = F.transform(
        feats_c, lambda f: F.concat(f["id"].cast("string"), F.lit(":"), f["value"].cast("string"))
    )
    return F.concat_ws(" ", label_c.cast("string"), tokens)


def write_sample_lines(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one text line per row to a new folder (refuses an existing one)."""
    lines.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)


def write_samples(samples: DataFrame, path: str, key_cols: Sequence[str] = ()) -> DataFrame:
    """Write samples as ``label id:value ...`` text lines to a new folder.

    Returns ``key_cols`` and the written ``line`` of every sample; reading the
    folder back with ``read_samples`` gives the same labels and features.
    """
    lines = samples.select(*key_cols, sample_line("label", "features").alias("line"))
    write_sample_lines(lines, path)
    return lines


def number_lines(raw: DataFrame) -> DataFrame:
    """``(path, line_no, line)`` from a text scan with ``path``, ``_cw_block``, ``line``.

    A file split is read in order by one task, so a row's position inside its
    split is its task-local counter (``monotonically_increasing_id``) minus the
    split's first counter. Adding the lines of the earlier splits of the same
    file gives the line number. Both offsets come from a table with one row per
    split, as small as the split list Spark already keeps on the driver, so
    it is broadcast (after a count); the lines themselves are never shuffled.
    """
    tagged = raw.withColumn("_cw_seq", F.monotonically_increasing_id())
    splits = tagged.groupBy("path", "_cw_block").agg(
        F.min("_cw_seq").alias("_cw_first"), F.count(F.lit(1)).alias("_cw_n")
    )
    earlier = Window.partitionBy("path").orderBy("_cw_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_cw_before", F.coalesce(F.sum("_cw_n").over(earlier), F.lit(0)))
    return tagged.join(broadcast_if_small(splits.drop("_cw_n")), ["path", "_cw_block"]).select(
        "path",
        (F.col("_cw_before") + F.col("_cw_seq") - F.col("_cw_first") + 1).alias("line_no"),
        "line",
    )


def text_scan_columns(text: DataFrame) -> DataFrame:
    """The columns ``number_lines`` needs, from a ``text`` source DataFrame (batch or stream)."""
    return text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_cw_block"),
        F.col("value").alias("line"),
    )


def lines_from_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every line of the files of ``folder`` as ``(path, line_no, line)``.

    Only the folder's own files are read (hidden files such as ``_SUCCESS``
    are skipped by Spark, and sub-folders are not descended). Line numbers
    are 1-based within each file.
    """
    return number_lines(text_scan_columns(spark.read.option("recursiveFileLookup", "false").text(folder)))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, bytes, is_dir, mtime)`` of the files of ``folder``; their contents are not read.

    Takes the same files, under the same paths, as ``lines_from_folder``.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder)
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("bytes"),
        F.lit(False).alias("is_dir"),
        F.col("_metadata.file_modification_time").alias("mtime"),
    )
