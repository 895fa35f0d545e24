"""Column expressions that turn impression-log fields into sparse features.

All of them are built-in Spark expressions (``from_json``, higher-order array
functions, string predicates), so sample building runs in the JVM with no
Python worker and stays inside whole-stage code generation where Spark allows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickwise.functions.murmur3 import murmur3_32

# JSON is parsed with string fields first: a numeric schema would silently turn
# quoted numbers ("12") into nulls. The values are cast afterwards.
_RAW_NAMED = T.ArrayType(
    T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("id", T.StringType()),
            T.StructField("value", T.StringType()),
        ]
    )
)

# Action codes that count as a click (2 and 21) or a click with purchase (3, 7, 18).
POSITIVE_ACTIONS = ("2", "21", "3", "7", "18")

# Item feature keys with this prefix and one of these suffixes are city rates.
CITY_RATE_PREFIX = "CITY#"
CITY_RATE_SUFFIXES = ("CTR", "CVR")

# User feature key prefixes left out of samples: price, short- and long-term interests.
USER_DROP_PREFIXES = ("PRICE#", "SHORT#", "LONG#")

# Position feature: MurmurHash3 x86_32 of "POS#" + pos with this seed, modulo this many buckets.
POSITION_PREFIX = "POS#"
POSITION_SEED = 12345
POSITION_BUCKETS = 10**9

BIAS_ID = 0


_WHOLE_NUMBER = r"^[+-]?[0-9]++(?:\.0*+)?\z"
_DECIMAL = r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def _to_bigint(s: Column) -> Column:
    """A whole number within 64 bits; ``12.0`` counts as 12, ``12.5`` and ``2d`` give null."""
    return F.when(s.rlike(_WHOLE_NUMBER), F.substring_index(s, ".", 1).try_cast("bigint"))


def _to_double(s: Column) -> Column:
    """A finite decimal number; ``NaN``, ``Infinity`` and ``2d`` give null."""
    value = s.try_cast("double")
    return F.when(s.rlike(_DECIMAL) & (F.abs(value) < F.lit(float("inf"))), value)


def raw_named_features(json_col: Column | str) -> Column:
    """``from_json`` of a feature list with string fields (step one of parsing).

    The parser reads a prefix of bad text and wraps a bare object. Parsed as the
    first of two lists, of which the second is empty, only one whole list passes.
    Texts in single quotes are not valid JSON and give null.
    """
    c = F.col(json_col) if isinstance(json_col, str) else json_col
    lists = F.from_json(F.concat(F.lit("["), c, F.lit(",[]]")), T.ArrayType(_RAW_NAMED), {"allowSingleQuotes": "false"})
    whole = F.filter(F.array(lists), lambda pair: (F.size(pair) == 2) & (F.size(F.get(pair, F.lit(1))) == 0))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


def typed_named_features(raw: Column) -> Column:
    """Cast the string fields of parsed features: ids to ``bigint``, values to ``double`` (step two)."""
    return F.transform(
        raw,
        lambda f: F.struct(
            f["key"].alias("key"),
            _to_bigint(f["id"]).alias("id"),
            _to_double(f["value"]).alias("value"),
        ),
    )


def complete_named_features(typed: Column) -> Column:
    """The typed list when every object has a key, an integral id and a numeric value; else null (step three).

    A null or unparsable list is already null here.
    """
    complete = F.forall(
        typed,
        lambda f: f.isNotNull() & f["key"].isNotNull() & f["id"].isNotNull() & f["value"].isNotNull(),
    )
    return F.when(F.coalesce(complete, F.lit(False)), typed)


def parse_named_features(json_col: Column | str) -> Column:
    """Parse a JSON feature list into ``array<struct<key, id, value>>``.

    Ids and values may be JSON numbers or numeric strings. Returns null when
    the text is null or not a JSON array, or when any object lacks a key, an
    integral id or a numeric value; ``[]`` gives an empty array. Inside one
    expression the steps may be evaluated more than once (higher-order
    functions are interpreted); ``operators.samples`` runs them as separate
    projections instead.
    """
    return complete_named_features(typed_named_features(raw_named_features(json_col)))


def drop_by_prefix_suffix(features: Column | str, prefix: str, suffixes: Iterable[str]) -> Column:
    """Drop features whose key starts with ``prefix`` and ends with any of ``suffixes`` (case-sensitive)."""
    c = F.col(features) if isinstance(features, str) else features
    suffixes = list(suffixes)

    def keep(f: Column) -> Column:
        key = f["key"]
        ends = F.lit(False)
        for sfx in suffixes:
            ends = ends | key.endswith(sfx)
        return ~F.coalesce(key.startswith(prefix) & ends, F.lit(False))

    return F.filter(c, keep)


def drop_city_rates(features: Column | str) -> Column:
    """Drop features whose key starts with ``CITY#`` and ends with ``CTR`` or ``CVR`` (case-sensitive)."""
    return drop_by_prefix_suffix(features, CITY_RATE_PREFIX, CITY_RATE_SUFFIXES)


def drop_key_prefixes(features: Column | str, prefixes: Iterable[str] = USER_DROP_PREFIXES) -> Column:
    """Drop features whose key starts with any of ``prefixes`` (case-sensitive)."""
    c = F.col(features) if isinstance(features, str) else features
    prefixes = list(prefixes)

    def keep(f: Column) -> Column:
        hit = F.lit(False)
        for p in prefixes:
            hit = hit | f["key"].startswith(p)
        return ~F.coalesce(hit, F.lit(False))

    return F.filter(c, keep)


def hashed_feature_id(col_name: str, prefix: str, seed: int, buckets: int) -> Column:
    """``unsigned_murmur3_32(prefix + value, seed) mod buckets`` of a string column; null stays null."""
    quoted = prefix.replace("'", "\\'")
    h = murmur3_32(f"concat('{quoted}', `{col_name}`)", seed)
    return F.when(F.col(col_name).isNotNull(), F.pmod(h, F.lit(int(buckets))))


def position_feature_id(pos_col: str = "pos") -> Column:
    """Hashed id of the displayed position; null position gives null (no feature)."""
    return hashed_feature_id(pos_col, POSITION_PREFIX, POSITION_SEED, POSITION_BUCKETS)


def click_label(action_col: Column | str = "action_type", positive: Iterable[str] = POSITIVE_ACTIONS) -> Column:
    """1 when the action code is exactly one of ``positive`` (as strings), else 0, null included."""
    c = F.col(action_col) if isinstance(action_col, str) else action_col
    return F.when(c.isin(list(positive)), F.lit(1)).otherwise(F.lit(0)).cast("int")


def ids_and_values(named: Column) -> Column:
    """Drop the keys of named features, keeping ``(id, value)`` in order."""
    return F.transform(named, lambda f: F.struct(f["id"].alias("id"), f["value"].alias("value")))


def with_bias(features: Column | str) -> Column:
    """Prepend the bias feature ``(0, 1.0)``; an existing id 0 stays as a second entry."""
    c = F.col(features) if isinstance(features, str) else features
    bias = F.struct(F.lit(BIAS_ID).cast("bigint").alias("id"), F.lit(1.0).alias("value"))
    return F.concat(F.array(bias), c)


def slot_of(id_col: Column) -> Column:
    """Feature slot: the id shifted right 32 bits with sign (id -1 is slot -1)."""
    return F.shiftright(id_col, 32)
