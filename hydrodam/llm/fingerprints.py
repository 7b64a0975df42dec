"""Document fingerprints that tell how much of two texts differs.

A text is cut into paragraphs, long ones into runs of words.  The digest of
each piece is added to three cells of an invertible Bloom lookup table: a cell
holds how many digests it got, and their keys and checks, each joined by XOR.
The table of all pieces is the fingerprint.

Subtracting the tables of two texts cancels the pieces they share.  A cell that
is left with one digest gives it away; taking that digest out of its other
cells frees more (peeling), until all differing pieces are known.  If some
remain, larger tables are tried, and at last the digests themselves are
compared, so the count is always exact.  To keep tables small and peeling cheap
for texts of any length, digests are dealt into lots of a few pieces, each with a
table of its own; the lots' tables add up to the fingerprint.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = r"\S+(?:[ \t]+\S+){0,23}"  # up to 24 words of a line
LOT = 8       # pieces of the longest text to a lot, on average
CELLS = 24    # of a table; three hash functions have a third each
LARGER = (96, 384)  # cells of the tables for further tries
ROUNDS = 8    # of peeling
ZERO = "struct(0L as n, 0L as key, 0L as chk)"


def digests(text: Column) -> Column:
    """A hash for each piece of a text."""
    return F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda piece: F.xxhash64(piece))


def holds(key: Column, cell: Column, cells: int) -> Column:
    """Whether a digest belongs to a cell: one in each third of the table."""
    third = cells // 3
    return F.pmod(F.call_function("shiftright", key, (F.floor(cell / third) * 16 + 7).cast("int")), F.lit(third)) == cell % third


def combined(a: Column, b: Column, sign: int | Column = 1) -> Column:
    return F.struct((a["n"] + sign * b["n"]).alias("n"), a["key"].bitwiseXOR(b["key"]).alias("key"),
                    a["chk"].bitwiseXOR(b["chk"]).alias("chk"))


def single(key: Column, n: Column | None = None) -> Column:
    """A cell with one digest."""
    return F.struct((F.lit(1) if n is None else n).cast("long").alias("n"), key.alias("key"), F.xxhash64(key).alias("chk"))


def table(keys: Column, cells: int = CELLS) -> Column:
    """The cells of a set of digests."""
    return F.transform(F.sequence(F.lit(0), F.lit(cells - 1)), lambda i: F.aggregate(
        F.filter(keys, lambda key: holds(key, i, cells)), F.expr(ZERO), lambda cell, key: combined(cell, single(key))))


def subtract(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: combined(x, y, -1))


def peel(cells_left: Column, cells: int = CELLS) -> Column:
    """``found``: the digests in a difference of tables, with n = 1 or -1 for the text
    that has them; ``rest``: how many cells could not be emptied."""
    def one_round(state: Column, _: Column) -> Column:
        pure = F.array_distinct(F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["chk"] == F.xxhash64(c["key"]))))
        left = F.transform(state["cells"], lambda c, i: F.aggregate(
            F.filter(state["pure"], lambda p: holds(p["key"], i, cells)), c, lambda cell, p: combined(cell, p, -1)))
        return F.when(state["turn"], F.struct((~state["turn"]).alias("turn"), pure.alias("pure"), state["cells"].alias("cells"),
                                              F.concat(state["found"], pure).alias("found"))).otherwise(
            F.struct((~state["turn"]).alias("turn"), state["pure"].alias("pure"), left.alias("cells"), state["found"].alias("found")))

    kind = "array<struct<n:bigint,key:bigint,chk:bigint>>"
    none = F.array().cast(kind)
    start = F.struct(F.lit(True).alias("turn"), none.alias("pure"), cells_left.cast(kind).alias("cells"), none.alias("found"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(2 * ROUNDS)), start, one_round, lambda state: F.struct(
        state["found"].alias("found"), F.size(F.filter(state["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0))).alias("rest")))


def differing(own: Column, other: Column, difference: Column) -> Column:
    """How many digests only one of two sets has, given the difference of their tables."""
    def peeled(cells_left: Column, cells: int) -> Column:
        # Through an array, so that peeling is done once for both fields; null if some digests remain.
        return F.get(F.transform(F.array(peel(cells_left, cells)), lambda p: F.when(p["rest"] == 0, F.size(p["found"]))), F.lit(0))

    return F.coalesce(peeled(difference, CELLS),
                      *[peeled(subtract(table(own, cells), table(other, cells)), cells) for cells in LARGER],
                      F.size(F.array_except(own, other)) + F.size(F.array_except(other, own)))


def lot(key: Column, lots: Column) -> Column:
    """The lot of a digest, by a hash of its own: with bits that also choose cells,
    the digests of one lot would crowd into a few cells."""
    return F.pmod(F.xxhash64(key, F.lit(1)), lots)


def fingerprint(tables: Column) -> Column:
    """The sum of all lots' tables as text: 24 cells of count, key and check."""
    whole = F.transform(F.sequence(F.lit(0), F.lit(CELLS - 1)), lambda i: F.aggregate(
        tables, F.expr(ZERO), lambda cell, one: combined(cell, F.get(one, i))))
    return F.array_join(F.transform(whole, lambda c: F.concat_ws(".", F.hex(c["n"]), F.hex(c["key"]), F.hex(c["chk"]))), "-")


def compare(texts: DataFrame, own: str, others: list[str], keep: list[str]) -> DataFrame:
    """Fingerprints of the texts in columns ``own`` and ``others``, and ``near_*``: the
    share of pieces that ``own`` has in common with each other text, from 0 to 1.

    ``keep`` must tell the rows apart; if ``texts`` is already partitioned by some
    of it, nothing is shuffled.  Null texts count as empty, and two texts
    without pieces as equal."""
    columns = [own, *others]
    cut = texts.select(*keep, F.array(*[digests(F.coalesce(c, F.lit(""))) for c in columns]).alias("_keys"))
    lots = (F.array_max(F.transform("_keys", F.size)) / LOT).cast("int") + 1
    pieces = (cut.select(*keep, lots.alias("_lots"), F.posexplode("_keys").alias("which", "_own"))
              .select(*keep, "_lots", "which", F.explode_outer("_own").alias("key"))
              .groupBy(*keep, lot(F.col("key"), F.col("_lots")).alias("_lot"))
              .agg(*[F.collect_set(F.when(F.col("which") == i, F.col("key"))).alias(f"_{i}") for i in range(len(columns))]))
    sizes = {f"_n{i}": F.size(f"_{i}") for i in range(len(columns))}
    tables = pieces.select("*", *[table(F.col(f"_{i}")).alias(f"_t{i}") for i in range(len(columns))])
    summed = (tables.groupBy(*keep)
              .agg(*[F.sum(n).alias(name) for name, n in sizes.items()],
                   *[F.sum(differing(F.col("_0"), F.col(f"_{i}"), subtract(F.col("_t0"), F.col(f"_t{i}")))).alias(f"_d{i}") for i in range(1, len(columns))],
                   *[F.collect_list(f"_t{i}").alias(f"_t{i}") for i in range(len(columns))]))
    total = lambda i: F.col("_n0") + F.col(f"_n{i}")
    near = [F.when(total(i) == 0, 1.0).otherwise((total(i) - F.col(f"_d{i}")) / (total(i) + F.col(f"_d{i}"))).alias(f"near_{c}")
            for i, c in enumerate(others, 1)]
    return summed.select(*keep, *[fingerprint(F.col(f"_t{i}")).alias(f"{c}_fingerprint") for i, c in enumerate(columns)], *near)
