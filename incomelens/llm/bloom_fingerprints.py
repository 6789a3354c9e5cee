"""Fingerprints of texts as invertible Bloom lookup tables, which tell how far two versions differ.

A text's paragraphs (lines, and the sentences of a line) are hashed to digests. Each digest is combined by
exclusive or into one cell of each of three small tables. Subtracting the tables of two texts, again by
exclusive or, cancels what they share. A cell left with a single digest gives it away, since part of every
digest is a checksum of the rest; taking that digest out of its other cells uncovers more. If cells remain
that no longer open, the difference was too large, and both texts are compared again in larger tables.

Everything is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BREAKS = r"\n+|(?<=[.!?])\s+"
CELLS = 16  # in each of the three tables of a fingerprint
_CHECK_BITS = 24
_CHECK = (1 << _CHECK_BITS) - 1
_FIELD_BITS = 13  # of a digest, for its place in one table
_ROUNDS = 24
_PER_BLOCK = 24  # digests of both texts that share one set of larger tables


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for several uses."""
    return F.transform(F.array(value), then)[0]


def _checksum(digest: Column) -> Column:
    return F.xxhash64(F.shiftrightunsigned(digest, _CHECK_BITS)).bitwiseAND(F.lit(_CHECK))


def paragraph_digests(text: Column, breaks: str = BREAKS) -> Column:
    """The distinct digests of a text's paragraphs: 40 bits of hash and 24 bits of checksum."""

    def digest(paragraph: Column) -> Column:
        high = F.xxhash64(paragraph).bitwiseAND(F.lit(~_CHECK))
        return high.bitwiseOR(_checksum(high))

    return F.array_distinct(F.transform(F.filter(F.split(text, breaks), lambda p: p != ""), digest))


def lookup_table(digests: Column, cells: int = CELLS) -> Column:
    """Three tables of ``cells`` cells, a power of two, as one array of long."""

    def table(number: int) -> Column:
        shift = _CHECK_BITS + number * _FIELD_BITS

        def cell(index: Column) -> Column:
            def add(total: Column, digest: Column) -> Column:
                here = F.shiftrightunsigned(digest, shift).bitwiseAND(F.lit(cells - 1)) == index
                return F.when(here, total.bitwiseXOR(digest)).otherwise(total)

            return F.aggregate(digests, F.lit(0).cast("long"), add)

        return F.transform(F.sequence(F.lit(0), F.lit(cells - 1)), cell)

    return F.concat(*[table(number) for number in range(3)])


def subtract(one: Column, other: Column) -> Column:
    return F.zip_with(one, other, lambda a, b: a.bitwiseXOR(b))


def differing(table: Column, cells: int = CELLS) -> Column:
    """The digests that a subtracted table recovers, or null if some cells stay closed."""

    def peel(state: Column, _: Column) -> Column:
        def take_out(found: Column) -> Column:
            return F.struct(
                subtract(state["cells"], lookup_table(found, cells)).alias("cells"),
                F.concat(state["found"], found).alias("found"),
                (F.size(found) > 0).alias("going"),
            )

        single = F.filter(state["cells"], lambda cell: (cell != 0) & (cell.bitwiseAND(F.lit(_CHECK)) == _checksum(cell)))
        return F.when(state["going"], _let(F.array_distinct(single), take_out)).otherwise(state)

    nothing = F.array().cast("array<bigint>")
    start = F.struct(table.alias("cells"), nothing.alias("found"), F.lit(True).alias("going"))
    return _let(
        F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), start, peel),
        lambda end: F.when(F.forall(end["cells"], lambda cell: cell == 0), end["found"]),
    )


def likeness(table: Column, digests: Column, other_table: Column, other_digests: Column) -> Column:
    """Share of paragraphs that two texts have in common among all of either, from 0 to 1.

    The fingerprints are subtracted first. Where that fails, the digests are dealt over blocks with tables of
    their own; a block's subtracted table is the table of both texts' digests together. A block that fails is
    tried once more in tables four times as large, and after that by comparing its digests as they are.
    """

    def in_block(digests: Column) -> Column:
        once = F.array_distinct(digests)
        return F.coalesce(
            _size(differing(lookup_table(digests))),
            _size(differing(lookup_table(digests, 4 * CELLS), 4 * CELLS)),
            2 * F.size(once) - F.size(digests),  # a text has each digest once
        )

    def in_blocks(both: Column) -> Column:
        def block(apart: Column, number: Column) -> Column:
            mine = F.filter(both["digests"], lambda d: F.shiftrightunsigned(d, _CHECK_BITS) % both["blocks"] == number)
            return apart + _let(mine, in_block)

        return F.aggregate(F.sequence(F.lit(0), both["blocks"] - 1), F.lit(0), block)

    def share(both: Column) -> Column:
        apart = F.coalesce(_size(differing(subtract(table, other_table))), in_blocks(both))
        total = F.size(both["digests"])
        return F.when(total == 0, 1.0).otherwise(_let(apart, lambda n: (total - n) / (total + n)))

    digests_of_both = F.concat(digests, other_digests)
    # An odd number of blocks is independent of the places in tables, whose sizes are powers of two.
    blocks = F.floor(F.size(digests_of_both) / _PER_BLOCK).cast("int") * 2 + 1
    return _let(F.struct(digests_of_both.alias("digests"), blocks.alias("blocks")), share)


def _size(array: Column) -> Column:
    """The size of an array, or null for null."""
    return _let(array, lambda a: F.when(a.isNotNull(), F.size(a)))


def fingerprint_text(table: Column) -> Column:
    """The cells as text in base 64, on one line."""
    cells = F.array_join(F.transform(table, lambda cell: F.lpad(F.hex(cell), 16, "0")), "")
    return F.translate(F.base64(F.unhex(cells)), "\r\n", "")


def with_next(rows: DataFrame, key: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Add ``columns`` of the row with the next smaller ``key``; the last row gets those of the first.

    ``key`` is a number; nulls come last, and equal keys are ordered by the hash of ``columns``. The keys
    are cut into ranges at approximate quantiles, four for each shuffle partition, and only the last row of a
    range looks further: to the first row of the next range, from a table with one row for each range.
    """
    partitions = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranges = 4 * partitions
    cuts = [i / ranges for i in range(1, ranges)]
    bounds = rows.agg(F.percentile_approx(key, cuts, 100 * ranges)).first()[0] or []
    below = F.filter(F.array(*map(F.lit, sorted(set(bounds)))), lambda bound: bound < F.col(key)) if bounds else F.array()
    ranged = rows.withColumns(
        {"_range": F.when(F.col(key).isNull(), -1).otherwise(F.size(below)), "_tie": F.xxhash64(*columns)}
    )
    order = [F.col(key).desc_nulls_last(), F.col("_tie")]
    within = Window.partitionBy("_range").orderBy(*order)
    found = F.struct(*columns)
    # With the number given, Spark keeps as many tasks for what callers compute from the rows.
    led = ranged.repartition(partitions, "_range").select("*", F.lead(found).over(within).alias("_next"))

    firsts = ranged.groupBy("_range").agg(F.max(key).alias("_first")).withColumnRenamed("_range", "_of")
    tops = ranged.join(F.broadcast(firsts), (F.col("_range") == F.col("_of")) & F.col(key).eqNullSafe(F.col("_first")))
    tops = tops.select("_range", found.alias("_top"), F.row_number().over(within).alias("_place")).where("_place = 1")
    along = Window.orderBy(F.col("_range").desc())
    everything = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = tops.select(
        F.col("_range").alias("_of"),
        F.coalesce(F.lead("_top").over(along), F.first("_top").over(everything)).alias("_onward"),
    )
    joined = led.join(after, led["_range"] == after["_of"])
    onward = F.coalesce("_next", "_onward")
    return joined.select(*rows.columns, *[onward[c].alias(prefix + c) for c in columns])
