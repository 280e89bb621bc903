"""Mixing sources to target weights by Sainte-Laguë apportionment.

Each source has a target number of words. A source's target stops at a multiple
of its size; what it cannot take is shared again among the others by weight.
Documents are dealt to shards by a seeded hash. Within a shard, each source's
words form blocks of equal length, and the shard's blocks go to the sources by
highest quotients (share divided by 1, 3, 5, ...), which gives whole numbers. A
seeded choice picks which blocks of a source are taken, or taken once more.

Shards hold about ``SHARD_WORDS`` words, so their number grows with the input
and a source with a third of all rows is spread over all of them. A small source
is spread over fewer, which follow from its own size, and has shorter blocks if
it would fill less than ``FEWEST_BLOCKS`` in a shard. Rounding to whole blocks
thus costs a small source no more of its target than a large one.

Defined results for odd input: a null source is a source of its own, last in
order. A null or empty text has size 0 and nothing is taken from it. Repeated
rows take up their own words. With no documents the result is empty.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payfacts.llm.expressions import record, white_space_words
from payfacts.session import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5  # words in the mix, as a multiple of all words
MOST_REPEATS = 2
BLOCK_WORDS = 128
FEWEST_BLOCKS = 64
SHARD_WORDS = 1 << 20
SEED = 7


def source_targets(
    sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most_repeats: int = MOST_REPEATS
) -> DataFrame:
    """``(source, source_no, source_size, target)`` from rows of ``(source, size)``.

    Weights go to the sources in code point order, again and again. The level
    is the number of words for a unit of weight once every excess is shared:
    sources are taken in the order in which a rising level would fill them,
    and the first that the level leaves room in ends the search.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = by_fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    return (
        totals.withColumn("source_no", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.lit(list(weights)), (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("most", most_repeats * F.col("source_size"))
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("fits", F.col("level") * F.col("weight") <= F.col("most"))
        .withColumn("level", F.first(F.when(F.col("fits"), F.col("level")), ignorenulls=True).over(everything))
        .withColumn("target", F.least(F.col("most"), F.coalesce("level", F.lit(0.0)) * F.col("weight")).cast("double"))
        .select("source", "source_no", "source_size", "target")
    )


def block_quotas(cells: DataFrame, block_words: int = BLOCK_WORDS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Adds ``blocks`` and ``quota`` to cells of ``(shard, source_no, cell_size, wanted)``.

    A cell is what one source has in one shard. Its number of seats can differ
    from its exact share of all seats by no more than a bound that follows from
    rounding every cell at a common divisor, so only quotients between the
    bounds are ranked: about three for each cell.
    """
    shard = Window.partitionBy("shard")
    part = F.col("wanted") / F.sum("wanted").over(shard)
    rounding = F.count(F.lit(1)).over(shard) / 2
    most = most_repeats * F.col("blocks")
    bounded = (
        cells.where("wanted > 0")
        .withColumn("blocks", F.ceil(F.col("cell_size") / block_words))
        .withColumn("seats", F.round(F.sum("wanted").over(shard) / block_words).cast("long"))
        .withColumn("sure", F.greatest(F.lit(0), F.floor(part * (F.col("seats") - rounding) - 0.5)))
        .withColumn("sure", F.least(F.col("sure"), most))
        .withColumn("possible", F.least(F.ceil(part * (F.col("seats") + rounding) + 0.5), most))
        .withColumn("open", F.col("seats") - F.sum("sure").over(shard))
    )
    quotient = F.col("wanted") / (2 * F.col("k") + 1)
    rank = F.row_number().over(Window.partitionBy("shard").orderBy(F.desc(quotient), "source_no", "k"))
    won = (
        bounded.where("possible > sure")
        .select("shard", "source_no", "wanted", "open", F.explode(F.expr("sequence(sure, possible - 1)")).alias("k"))
        .withColumn("rank", rank)
        .where("rank <= open")
        .groupBy("shard", "source_no")
        .agg(F.count(F.lit(1)).alias("won"))
    )
    return bounded.join(won, ["shard", "source_no"], "left").select(
        *cells.columns, "blocks", (F.col("sure") + F.coalesce("won", F.lit(0))).alias("quota")
    )


def mixed(rows: DataFrame, seed: int = SEED, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``(record, size, source_size, target, taken)`` from rows of ``(record, source, size, mark)``.

    ``mark`` is a hash that deals a row to its shard and orders it there.
    """
    targets = materialize(source_targets(rows.select("source", "size")))
    words = targets.agg(F.sum("source_size")).first()[0] or 0
    shards = max(1, ceil(words / shard_words))

    own_shards = F.least(F.lit(shards), F.greatest(F.lit(1), F.floor(F.col("source_size") / (FEWEST_BLOCKS * block_words))))
    first_shard = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(shards))
    placed = rows.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).withColumn(
        "shard", F.pmod(first_shard + F.pmod("mark", own_shards), F.lit(shards))
    )
    # Cells are apportioned as if all their blocks had full length, so that a shorter block costs no more than it holds.
    blocks = F.greatest(F.ceil(F.col("cell_words") / block_words), F.least("cell_words", F.lit(FEWEST_BLOCKS)))
    cells = (
        placed.groupBy("shard", "source_no", "source_size", "target")
        .agg(F.sum("size").alias("cell_words"))
        .withColumn("cell_size", blocks * block_words)
        .withColumn("wanted", F.try_divide(F.col("target") * F.col("cell_size"), "source_size"))
        .select("shard", "source_no", "cell_words", "cell_size", "wanted")
    )

    def draw(block: Column) -> Column:
        return F.xxhash64(F.lit(seed), "shard", "source_no", block.cast("long"))

    # The blocks with the lowest draws are taken once more than the others.
    chosen = block_quotas(cells, block_words).select(
        "shard",
        "source_no",
        "cell_words",
        "blocks",
        F.floor(F.col("quota") / F.col("blocks")).alias("rounds"),
        F.get(
            F.array_sort(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), draw)),
            (F.col("quota") % F.col("blocks") - 1).cast("int"),
        ).alias("last_draw"),
    )
    in_cell = Window.partitionBy("shard", "source_no").orderBy("mark", "size").rowsBetween(Window.unboundedPreceding, 0)
    begin, end = F.col("cell_end") - F.col("size"), F.col("cell_end")

    def block_begin(block: Column) -> Column:
        return F.floor(block * F.col("cell_words") / F.col("blocks"))

    def block_of(word: Column) -> Column:
        return F.floor(((word + 1) * F.col("blocks") - 1) / F.col("cell_words"))

    extra = F.when(
        F.col("last_draw").isNotNull() & (F.col("size") > 0),
        F.aggregate(
            F.sequence(block_of(begin), block_of(end - 1)),
            F.lit(0).cast("long"),
            lambda total, block: total
            + F.when(
                draw(block) <= F.col("last_draw"),
                F.least(end, block_begin(block + 1)) - F.greatest(begin, block_begin(block)),
            ).otherwise(F.lit(0).cast("long")),
        ),
    ).otherwise(F.lit(0))
    return (
        placed.withColumn("cell_end", F.sum("size").over(in_cell))
        .join(chosen, ["shard", "source_no"], "left")
        .select(
            "record",
            "size",
            "source_size",
            "target",
            F.coalesce(F.col("rounds") * F.col("size") + extra, F.lit(0)).cast("long").alias("taken"),
            "mark",
        )
    )


def _rows(docs: DataFrame, kept: Column, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    return docs.select(
        kept,
        F.col(source_col).alias("source"),
        F.size(white_space_words(F.col(text_col))).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("mark"),
    )


def mixing_report(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = SEED
) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    rows = materialize(_rows(docs, F.struct(F.col(id_col).alias("doc_id")).alias("record"), id_col, text_col, source_col, seed))
    return mixed(rows, seed).select("record.doc_id", "size", "source_size", "target", "taken")


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = SEED
) -> DataFrame:
    """The mix as rows of ``docs``: each document as often as its words are taken on average.

    Texts stay whole. A document of which a part is taken gets one more row or
    not, by a seeded draw with that part as its chance.
    """
    drawn = F.pmod(F.xxhash64("mark", F.lit(seed)), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(F.col("taken") / F.col("size") + drawn).cast("int")
    rows = mixed(_rows(docs, record(docs), id_col, text_col, source_col, seed), seed).where("taken > 0")
    return rows.select("record", F.explode(F.array_repeat(F.lit(0), times))).select("record.*")
