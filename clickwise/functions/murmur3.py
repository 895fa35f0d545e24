"""MurmurHash3 (x86, 32-bit) of a string's UTF-8 bytes, as a Spark column.

Spark's own ``hash`` is fixed at seed 42 and mixes the trailing bytes of a
string differently from the standard algorithm, so it cannot reproduce ids
made elsewhere with the standard hash. This module builds the standard hash
out of built-in SQL functions, so it runs inside the JVM with no Python worker:

* the bytes come from ``encode(s, 'UTF-8')`` via ``hex``/``conv``;
* 4-byte little-endian blocks are folded with ``aggregate``;
* values live in a ``bigint`` masked to 32 bits, and every 32x32-bit product is
  split into 16-bit halves so it never overflows 64 bits under ANSI mode;
* intermediates are bound once with ``transform(array(x), v -> ...)[0]`` so
  the expression tree stays small.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column
from pyspark.sql import functions as F

# Constants of the MurmurHash3 x86_32 algorithm.
C1 = 0xCC9E2D51
C2 = 0x1B873593
MIX_ADD = 0xE6546B64
FMIX1 = 0x85EBCA6B
FMIX2 = 0xC2B2AE35
MASK32 = 0xFFFFFFFF

_names = (f"v{i}" for i in itertools.count())


def _let(expr: str, body) -> str:
    """Bind ``expr`` to a fresh lambda variable and evaluate ``body(var)``."""
    var = next(_names)
    return f"transform(array({expr}), {var} -> {body(var)})[0]"


def _mul32(x: str, c: int) -> str:
    lo, hi = c & 0xFFFF, c >> 16
    return _let(x, lambda v: f"(({v} * {lo}) + shiftleft(({v} * {hi}) & 65535, 16)) & {MASK32}")


def _rotl32(x: str, r: int) -> str:
    return _let(x, lambda v: f"(shiftleft({v}, {r}) & {MASK32}) | shiftright({v}, {32 - r})")


def _mix_k(k: str) -> str:
    return _mul32(_rotl32(_mul32(k, C1), 15), C2)


def _mix_h(h: str, k: str) -> str:
    rotated = _rotl32(f"(({h}) ^ ({_mix_k(k)}))", 13)
    return _let(rotated, lambda v: f"(({v} * 5) + {MIX_ADD}) & {MASK32}")


def _fmix(h: str) -> str:
    a = _let(h, lambda v: f"{v} ^ shiftright({v}, 16)")
    b = _mul32(a, FMIX1)
    c = _let(b, lambda v: f"{v} ^ shiftright({v}, 13)")
    d = _mul32(c, FMIX2)
    return _let(d, lambda v: f"{v} ^ shiftright({v}, 16)")


def murmur3_32_sql(string_expr: str, seed: int) -> str:
    """SQL text of the unsigned 32-bit hash (as ``bigint``); null for null input."""
    seed = seed & MASK32

    def with_bytes(bs: str) -> str:
        n = f"size({bs})"
        nblocks = f"({n} div 4)"

        def block(i: str) -> str:
            return (
                f"({bs}[4*{i}] | shiftleft({bs}[4*{i}+1], 8) | "
                f"shiftleft({bs}[4*{i}+2], 16) | shiftleft({bs}[4*{i}+3], 24))"
            )

        blocks = (
            f"aggregate(sequence(0, greatest({nblocks} - 1, 0)), cast({seed} as bigint), "
            f"(h, i) -> if(i < {nblocks}, {_mix_h('h', block('i'))}, h))"
        )
        tail_len = f"({n} % 4)"
        tail = (
            f"(if({tail_len} >= 1, {bs}[4*{nblocks}], 0) | "
            f"if({tail_len} >= 2, shiftleft({bs}[4*{nblocks}+1], 8), 0) | "
            f"if({tail_len} >= 3, shiftleft({bs}[4*{nblocks}+2], 16), 0))"
        )

        def finish(h: str) -> str:
            with_tail = f"if({tail_len} > 0, ({h}) ^ ({_mix_k(tail)}), {h})"
            return _fmix(f"(({with_tail}) ^ {n})")

        return _let(blocks, finish)

    hex_str = f"hex(encode({string_expr}, 'UTF-8'))"
    byte_array = _let(
        hex_str,
        lambda hx: f"transform(sequence(0, greatest(length({hx}) div 2 - 1, 0)), j -> "
        f"cast(conv(substr({hx}, 2*j+1, 2), 16, 10) as bigint))",
    )
    # An empty string gives sequence(0, 0) above; keep only real bytes.
    byte_array = _let(hex_str, lambda hx: f"slice({byte_array}, 1, length({hx}) div 2)")
    return f"if(({string_expr}) is null, cast(null as bigint), {_let(byte_array, with_bytes)})"


def murmur3_32(sql_expr: str, seed: int) -> Column:
    """Unsigned MurmurHash3 x86_32 of the UTF-8 bytes of a SQL string expression.

    ``sql_expr`` is SQL text such as a column name or ``concat('POS#', pos)``.
    """
    return F.expr(murmur3_32_sql(sql_expr, seed))
