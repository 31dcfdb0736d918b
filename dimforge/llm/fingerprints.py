"""Document fingerprints whose difference gives back the passages in which two versions differ.

A text is the set of its passages' digests, and its fingerprint an invertible Bloom
lookup table: each digest is added to one cell in each of three parts of the table, and
a cell keeps only the number of its digests, their XOR and the XOR of their check
values. Subtracting the cells of two fingerprints cancels all passages that both have.
A cell left with a single digest gives it away; taking that digest out of its other
cells uncovers more, until the table is empty. If cells remain, too many passages
differ for the table, and both texts are entered into a larger one.

All of it is built from column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimforge.llm.words import bind

#: A passage is a line or part of one. Passages are short at the start of a text and longer further on, so that short texts
#: have several and long ones not too many: up to the first position each rule holds, from the position of the one before.
PASSAGES = ((100, r"[^\n]{10}[^\n\s]{0,15}|[^\n]+"), (500, r"[^\n]{100}[^\n.!?]*[.!?]*|[^\n]+"), (1 << 30, r"[^\n]{300}[^\n.!?]*[.!?]*|[^\n]+"))
#: Cells of the fingerprint, and of the larger tables tried in turn.
SIZES = (15, 72, 288, 960)
PARTS = 3
ROUNDS = 16
_CELLS = "array<struct<n:int,keys:bigint,checks:bigint>>"
_KEYS = "array<bigint>"


def passages(text: Column) -> Column:
    """Digests of the distinct passages of a text; none for NULL."""
    text, start, found = F.coalesce(text, F.lit("")), 0, []
    for end, passage in PASSAGES:
        found.append(F.regexp_extract_all(F.substring(text, start + 1, end - start), F.lit(passage), F.lit(0)))
        start = end
    return F.array_distinct(F.transform(F.concat(*found), lambda p: F.xxhash64(p)))


def _check(key: Column) -> Column:
    return F.xxhash64(key, F.lit(1))


def _cells_of(key: Column, size: int) -> Column:
    """The cells that a digest belongs to: 21 of its bits each choose one of a part."""
    part = size // PARTS
    return F.array(*((F.shiftrightunsigned(key, 21 * i).bitwiseAND(F.lit(0x1FFFFF)) % part + i * part).cast("int") for i in range(PARTS)))


def _xor(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(y))


def cells(digests: Column, size: int = SIZES[0]) -> Column:
    """The lookup table of a set of digests."""
    entries = F.transform(digests, lambda k: F.struct(k.alias("k"), _check(k).alias("check"), _cells_of(k, size).alias("at")))
    cell = lambda c, entries: bind(F.filter(entries, lambda e: F.array_contains(e["at"], c)), lambda own: F.struct(
        F.size(own).alias("n"), _xor(own["k"]).alias("keys"), _xor(own["check"]).alias("checks")))
    numbers = F.sequence(F.lit(0), F.lit(size - 1))
    return bind(entries, lambda e: F.transform(numbers, lambda c: cell(c, e))).cast(_CELLS)


def fingerprint(table: Column) -> Column:
    """A lookup table as text."""
    return F.array_join(F.transform(table, lambda c: F.concat_ws(".", *(F.hex(c[f]) for f in ("n", "keys", "checks")))), "-")


def _peel(difference: Column, size: int) -> Column:
    """The digests that subtracted tables give back: NULL if cells remain."""

    def alone(cells_: Column) -> Column:
        single = F.filter(cells_, lambda c: (F.abs(c["n"]) == 1) & (c["checks"] == _check(c["keys"])))
        return F.transform(F.array_distinct(F.transform(single, lambda c: F.struct(c["keys"].alias("k"), c["n"].alias("n")))), lambda f: F.struct(
            f["k"].alias("k"), f["n"].alias("n"), _check(f["k"]).alias("check"), _cells_of(f["k"], size).alias("at")))

    def without(cells_: Column, found: Column) -> Column:
        return F.transform(cells_, lambda c, i: bind(F.filter(found, lambda f: F.array_contains(f["at"], i)), lambda own: F.when(
            F.size(own) == 0, c).otherwise(F.struct(
                (c["n"] - F.aggregate(own["n"], F.lit(0), lambda x, n: x + n)).alias("n"),
                c["keys"].bitwiseXOR(_xor(own["k"])).alias("keys"),
                c["checks"].bitwiseXOR(_xor(own["check"])).alias("checks")))))

    kind = f"struct<cells:{_CELLS},found:{_KEYS}>"
    state = lambda c, f: F.struct(c.cast(_CELLS).alias("cells"), f.cast(_KEYS).alias("found")).cast(kind)
    step = lambda s, _: bind(alone(s["cells"]), lambda new: F.when(F.size(new) == 0, s).otherwise(
        state(without(s["cells"], new), F.concat(s["found"], new["k"])))).cast(kind)
    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), state(difference, F.array()), step)
    empty = lambda c: (c["n"] == 0) & (c["keys"] == 0) & (c["checks"] == 0)
    return bind(end, lambda s: F.when(F.forall(s["cells"], empty), s["found"]))


def with_difference(df: DataFrame, a: str, b: str, out: str) -> DataFrame:
    """``df`` with ``out``: digests of the passages in just one of two texts, from the columns ``a`` and ``b`` of their passages.

    Larger tables are tried in turn while peeling fails; should the largest fail too, the
    sets themselves are compared. Equal and empty sets differ in nothing.
    """
    minus = lambda x, y: F.zip_with(x, y, lambda p, q: F.struct(
        (p["n"] - q["n"]).alias("n"), p["keys"].bitwiseXOR(q["keys"]).alias("keys"), p["checks"].bitwiseXOR(q["checks"]).alias("checks")))
    one, other, known = F.col(a), F.col(b), F.col(out)
    df = df.withColumn(out, F.lit(None).cast("array<bigint>"))
    for size in SIZES:
        # No table gives back more digests than it has cells, so one too small for the difference in number is passed over.
        peeled = F.when(F.abs(F.size(one) - F.size(other)) <= size, _peel(minus(cells(one, size), cells(other, size)), size))
        df = df.withColumn(out, F.when(known.isNotNull(), known).otherwise(peeled))
    rest = F.concat(F.array_except(one, other), F.array_except(other, one))
    return df.withColumn(out, F.when(known.isNotNull(), known).otherwise(rest))


def likeness(a: Column, b: Column, differing: Column) -> Column:
    """Share of the passages of two texts that both have: 1 for equal sets, also empty ones."""
    n, d = F.size(a) + F.size(b), F.size(differing)
    return F.when(n == 0, F.lit(1.0)).otherwise((n - d) / (n + d))
