"""Model text format: one ``id w z n`` line per feature.

A saved model folder may repeat an id; the line read last wins, files taken
in name order and lines in file order. The winner is chosen with ``max_by``,
a partial-plus-final hash aggregate, so no id is ever gathered in one place
beyond its own few lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickwise.sources.sample_text import _VALUE

_MODEL_LINE = rf"^[+-]?[0-9]+ {_VALUE} {_VALUE} {_VALUE}$"


def parse_model_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse ``id w z n`` lines, failing the job on any line that does not parse.

    Leading and trailing white space is removed first. Keeps the other input
    columns (for example ``path`` and ``line_no``).
    """
    body = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    toks = F.split(body, " ")
    fid = toks.getItem(0).try_cast("bigint")
    w = toks.getItem(1).try_cast("double")
    z = toks.getItem(2).try_cast("double")
    n = toks.getItem(3).try_cast("double")
    ok = (
        F.coalesce(body.rlike(_MODEL_LINE), F.lit(False))
        & fid.isNotNull()
        & w.isNotNull()
        & z.isNotNull()
        & n.isNotNull()
    )
    bad = F.raise_error(F.concat(F.lit("unparsable model line: "), F.coalesce(F.col(line_col), F.lit("<null>"))))
    others = [c for c in lines.columns if c != line_col]
    return lines.select(
        *others,
        F.when(ok, fid).otherwise(bad).alias("feature_id"),
        F.when(ok, w).alias("w"),
        F.when(ok, z).alias("z"),
        F.when(ok, n).alias("n"),
    )


def read_model(lines: DataFrame, order_cols=("path", "line_no"), line_col: str = "line") -> DataFrame:
    """One ``(feature_id, w, z, n)`` row per distinct id; the last line wins.

    "Last" is the greatest ``order_cols`` tuple, paths compared as strings.
    Rows with ``w = 0`` are kept: they carry ``z`` and ``n`` for resuming.
    """
    return model_with_source(lines, order_cols, line_col).select("feature_id", "w", "z", "n")


def model_with_source(lines: DataFrame, order_cols=("path", "line_no"), line_col: str = "line") -> DataFrame:
    """``read_model`` plus where each winning line came from and how many lines had the id."""
    parsed = parse_model_lines(lines, line_col)
    order = F.struct(*[F.col(c) for c in order_cols])
    best = F.max_by(F.struct("w", "z", "n", *[F.col(c) for c in order_cols]), order)
    agg = parsed.groupBy("feature_id").agg(best.alias("_cw_best"), F.count(F.lit(1)).cast("int").alias("copies"))
    return agg.select(
        "feature_id",
        "_cw_best.w",
        "_cw_best.z",
        "_cw_best.n",
        *[F.col(f"_cw_best.{c}").alias(f"source_{c}") for c in order_cols],
        "copies",
    )


def model_line(model: DataFrame) -> DataFrame:
    """``(feature_id, line)`` with the text line ``id w z n`` of every feature.

    Doubles are printed by Spark's cast, which reads back as the same value.
    """
    return model.select(
        "feature_id",
        F.concat_ws(
            " ",
            F.col("feature_id").cast("string"),
            F.col("w").cast("string"),
            F.col("z").cast("string"),
            F.col("n").cast("string"),
        ).alias("line"),
    )


def write_model(model: DataFrame, path: str, num_files: int | None = None) -> DataFrame:
    """Write every feature, ``w = 0`` included, as ``id w z n`` text to a new folder.

    Refuses to overwrite an existing folder. ``num_files`` fixes the number of
    output files (100 is customary); by default the model's
    own partitioning decides. Returns the written ``(feature_id, line)`` rows.
    """
    lines = model_line(model)
    out = lines if num_files is None else lines.repartition(int(num_files))
    out.select(F.col("line").alias("value")).write.mode("errorifexists").text(path)
    return lines
