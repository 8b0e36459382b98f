"""Address ranges: overlapping ranges cut into disjoint ones, and address lists put into the fewest blocks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Addresses are put together in slices of 2 ** 16, then the slices themselves, of which there are as many.
SLICE_BITS = 16
SLICE = 1 << SLICE_BITS


def _slice(address: str) -> Column:
    return F.shiftright(address, SLICE_BITS)


def _joined(pieces: DataFrame, part: Column) -> DataFrame:
    """Disjoint ``pieces`` with those joined that touch and have the same country, within each ``part``."""
    order = Window.partitionBy("part").orderBy("ip_start")
    goes_on = F.col("country").eqNullSafe(F.lag("country").over(order)) & (F.lag("ip_end").over(order) + 1 == F.col("ip_start"))
    runs = pieces.withColumn("part", part).withColumn("run", F.when(goes_on, 0).otherwise(1))
    return runs.withColumn("run", F.sum("run").over(order)).groupBy("part", "run").agg(
        F.min("ip_start").alias("ip_start"), F.max("ip_end").alias("ip_end"), F.first("country").alias("country")).drop("part", "run")


def disjoint_ranges(ranges: DataFrame, rank: str = "ip_start") -> DataFrame:
    """``ranges`` (ip_start, ip_end, country) that may overlap, as disjoint ones in which the narrowest wins.

    Of equally wide ranges the one with the smallest ``rank`` wins.  A new piece
    starts wherever a range begins or ends, and looks up the ranges that hold it.
    A range is filed by its width in cells at least as large, so it lies in one or
    two of them however wide it is.  Neighbouring pieces with the same country,
    null included, become one range.  Ranges that end before they start are left out.
    """
    filed = ranges.where("ip_start <= ip_end").withColumn("level", F.length(F.bin(F.col("ip_end") - F.col("ip_start")))).select(
        "ip_start", "ip_end", "level", F.explode(F.expr("sequence(shiftright(ip_start, level), shiftright(ip_end, level))")).alias("cell"),
        F.struct((F.col("ip_end") - F.col("ip_start")).alias("width"), F.col(rank).alias("rank"), "ip_start", "country").alias("claim"))
    # Pieces end at the borders of slices, too, so that each slice is put together by itself.
    slices = ranges.where("ip_start <= ip_end").select(F.explode(F.sequence(_slice("ip_start"), _slice("ip_end"))).alias("slice")).distinct()
    cuts = ranges.where("ip_start <= ip_end").select(F.explode(F.array("ip_start", F.col("ip_end") + 1)).alias("at"))
    cuts = cuts.unionByName(slices.select((F.col("slice") * SLICE).alias("at"))).distinct().withColumn("slice", _slice("at"))
    following = F.lead("at").over(Window.partitionBy("slice").orderBy("at"))
    pieces = cuts.select("at", F.coalesce(following, (F.col("slice") + 1) * SLICE).alias("next"))
    looked = pieces.select("*", F.explode(F.sequence(F.lit(1), F.lit(2 * SLICE_BITS))).alias("level")).withColumn("cell", F.expr("shiftright(at, level)"))
    claimed = looked.join(filed, ["level", "cell"]).where("at between ip_start and ip_end").groupBy("at", "next").agg(F.min("claim").alias("claim"))
    whole = _joined(claimed.select(F.col("at").alias("ip_start"), (F.col("next") - 1).alias("ip_end"), "claim.country"), _slice("ip_start"))
    # Only ranges at a border can go on in the next slice: two for each slice at most.
    at_border = (F.col("ip_start") % SLICE == 0) | ((F.col("ip_end") + 1) % SLICE == 0)
    return whole.where(~at_border).unionByName(_joined(whole.where(at_border), F.lit(0)))


def _fewest_blocks(held: DataFrame, part: Column) -> DataFrame:
    """``held`` (distinct ``number`` and what it counts) summed up by ``first`` and ``bits`` of its block, within each ``part``.

    A number's block is the largest one around it, of 2 ** ``bits`` numbers and
    starting at a multiple of that, of which every number is held.
    """
    order = Window.partitionBy("part").orderBy("number")
    run = Window.partitionBy("part", "run")
    runs = held.withColumn("part", part).withColumn("run", F.col("number") - F.row_number().over(order))
    runs = runs.select("*", F.min("number").over(run).alias("low"), F.max("number").over(run).alias("high"))
    sizes = F.array(*[F.struct((F.col("number") - F.col("number") % (1 << bits)).alias("first"), F.lit(bits).alias("bits"),
                               F.lit(1 << bits).cast("bigint").alias("size")) for bits in range(SLICE_BITS + 1)])
    full = F.filter(sizes, lambda block: (block["first"] >= F.col("low")) & (block["first"] + block["size"] - 1 <= F.col("high")))
    return runs.withColumn("block", F.element_at(full, -1)).groupBy("block.first", "block.bits").agg(
        F.sum("addresses").alias("addresses"), F.sum("threats").alias("threats"), F.max("last_seen").alias("last_seen"))


def _dotted(number: Column) -> Column:
    return F.concat_ws(".", *[(F.shiftright(number, shift) % 256).cast("string") for shift in (24, 16, 8, 0)])


def address_blocks(addresses: DataFrame) -> DataFrame:
    """The fewest blocks that hold exactly the given addresses: block (``a.b.c.d/p``), addresses, threats and last_seen.

    ``addresses`` has a distinct ``number`` each, with ``threats`` and
    ``last_seen``.  Blocks are found within slices of 65,536 addresses; slices
    that are full, and only those, are then joined in the same way.
    """
    blocks = _fewest_blocks(addresses.withColumn("addresses", F.lit(1).cast("bigint")), _slice("number"))
    full = blocks.where(F.col("bits") == SLICE_BITS).withColumn("number", _slice("first")).drop("first", "bits")
    wide = _fewest_blocks(full, F.lit(0)).withColumns({"first": F.col("first") * SLICE, "bits": F.col("bits") + SLICE_BITS})
    found = blocks.where(F.col("bits") < SLICE_BITS).unionByName(wide)
    return found.select(F.concat_ws("/", _dotted(F.col("first")), (2 * SLICE_BITS - F.col("bits")).cast("string")).alias("block"),
                        "addresses", "threats", "last_seen")
