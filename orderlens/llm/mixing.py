"""Mixing sources to target weights with a low-discrepancy schedule.

The words of each source, its documents in shuffled order, form a stream that
is cut into blocks of equal length. The schedule has one slot per block that
the mix takes: golden-ratio points are mapped through the sources' cumulative
shares, so every stretch of the mix holds the sources in nearly their target
proportions. The r-th slot of a source takes the r-th block of its stream,
starting over when the stream ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.common import free_name
from orderlens.session import cut_lineage
from orderlens.sources import read_table

MAX_REPEATS = 3
BLOCK_WORDS = 1024
SLOTS_PER_CHUNK = 65536
CELLS = 1024
# 2**32 divided by the golden ratio: its multiples modulo 2**32 spread evenly.
GOLDEN_STEP = 2654435769


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source of ``sizes`` (source, size): its number, words and target words.

    Sources by code point, null last, weigh 1, 2, 3, repeating, and share the
    words of all sources. A target stops at ``max_repeats`` times its source,
    and what is over goes to the other sources by weight. With caps sorted by
    cap per weight, the capped sources come first; the common level is that of
    the first source whose cap lies above it.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everywhere = Window.partitionBy()
    in_order = everywhere.orderBy(F.asc_nulls_last("source"))
    totals = totals.withColumn("source_no", F.row_number().over(in_order)).withColumns(
        {"weight": F.pmod(F.col("source_no") - 1, F.lit(3)) + 1, "cap": F.lit(max_repeats) * F.col("source_size")}
    )
    by_cap = everywhere.orderBy(F.col("cap") / F.col("weight"), "source_no")
    left = F.sum("source_size").over(everywhere) - F.sum("cap").over(by_cap) + F.col("cap")
    level = left / F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    below = F.when(F.col("level") <= F.col("cap") / F.col("weight") * (1 + 1e-12), F.col("level"))
    levelled = totals.withColumns({"level": level, "turn": F.row_number().over(by_cap)})
    common = F.min_by(below, F.when(below.isNotNull(), F.col("turn"))).over(everywhere)
    return levelled.select(
        "source_no", "source", "source_size", F.least(F.col("cap"), common * F.col("weight")).cast("double").alias("target")
    )


def _with_slots(targets: DataFrame, max_repeats: int, block_words: int) -> DataFrame:
    """How many blocks each source gives, how many slots it needs, and the words of its last slot."""
    words = F.least(F.round("target").cast("long"), F.lit(max_repeats) * F.col("source_size"))
    rest = F.when(F.col("source_size") > 0, F.col("words") % F.col("source_size")).otherwise(0)
    cycles = F.when(F.col("source_size") > 0, (F.col("words") - F.col("rest")) / F.col("source_size")).otherwise(0)
    rest_blocks = F.ceil(F.col("rest") / block_words)
    return (
        targets.withColumn("words", words)
        .withColumn("rest", rest)
        .withColumns({"blocks": F.ceil(F.col("source_size") / block_words), "cycles": F.round(cycles).cast("long")})
        .withColumns(
            {
                "slots": F.col("cycles") * F.col("blocks") + rest_blocks,
                "last_words": F.when(F.col("rest") > 0, F.col("rest") - (rest_blocks - 1) * block_words).otherwise(block_words),
            }
        )
    )


def _golden_point(t):
    """The t-th golden-ratio point in [0, 1), computed in whole numbers so that it stays exact for any t."""
    low, high = F.pmod(t, F.lit(65536)), F.pmod(F.floor(t / 65536), F.lit(65536))
    step = low * GOLDEN_STEP + F.pmod(high * GOLDEN_STEP, F.lit(65536)) * 65536
    return F.pmod(step, F.lit(2**32)) / F.lit(float(2**32))


def source_schedule(targets: DataFrame) -> DataFrame:
    """The slots of the mix in order: slot, source_no and the slot's rank within its source.

    ``targets`` has source_no and slots. The points give a source its number
    of slots up to a few; surplus slots are left out, missing ones follow at
    the end, so every source gets exactly the slots it needs.
    """
    spark = targets.sparkSession
    total = int(targets.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0])
    upto = F.sum("slots").over(Window.partitionBy().orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0))
    shares = targets.where("slots > 0").select(
        "source_no", "slots", ((upto - F.col("slots")) / max(total, 1)).alias("low"), (upto / max(total, 1)).alias("high")
    )
    # Equal cells of [0, 1) turn the range lookup into an equality join.
    last_cell = F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))
    cells = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), last_cell)))
    points = spark.range(total).select(F.col("id").alias("slot"), _golden_point(F.col("id")).alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * CELLS))
    drawn = points.join(cells, "cell").where("point >= low AND point < high")
    drawn = drawn.select("slot", "source_no", F.floor(F.col("slot") / SLOTS_PER_CHUNK).alias("chunk"))

    # Ranks within a source: counted per chunk of slots, so no source is ranked in one task.
    chunks = drawn.groupBy("source_no", "chunk").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source_no").orderBy("chunk")
    chunks = chunks.withColumn("before", F.sum("n").over(before) - F.col("n"))
    place = F.row_number().over(Window.partitionBy("source_no", "chunk").orderBy("slot")) - 1
    ranked = drawn.withColumn("place", place).join(chunks, ["source_no", "chunk"])
    ranked = ranked.select("slot", "source_no", (F.col("before") + F.col("place")).alias("rank"))

    wanted = shares.select("source_no", "slots")
    got = chunks.groupBy("source_no").agg(F.sum("n").alias("got"))
    missing = wanted.join(got, "source_no", "left").withColumn("got", F.coalesce("got", F.lit(0))).where("got < slots")
    missing = missing.withColumn("rank", F.explode(F.sequence("got", F.col("slots") - 1)))
    missing = missing.select((F.col("rank") + total).alias("slot"), "source_no", "rank")
    return ranked.join(wanted, "source_no").where("rank < slots").select("slot", "source_no", "rank").unionByName(missing)


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    seed: int = 11,
) -> tuple[DataFrame, DataFrame]:
    """The mix, and what it takes of every input row.

    The first frame lists the pieces of the mix: slot, source, doc_id, row,
    from_word (within its block) and words. The second has one row per input
    row: doc_id, size, source_size, target and taken, the words that the mix
    takes from the row with repeats counted.

    Null texts and texts without words have size 0 and are never taken; null is
    a source of its own; rows that repeat an identifier are mixed as separate
    rows. An empty table gives empty results. The same rows give the same mix.
    """
    words = F.regexp_count(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    rows = cut_lineage(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(f"`{id_col}`").alias("doc_id"),
            F.col(f"`{source_col}`").alias("source"),
            words.cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    targets = cut_lineage(_with_slots(source_targets(rows, max_repeats), max_repeats, block_words), "mix-targets")
    numbered = rows.join(targets, rows["source"].eqNullSafe(targets["source"])).select(
        "row", "doc_id", "size", "source_no", "source_size", "target", F.xxhash64(F.lit(seed), "doc_id").alias("order")
    )

    # Shuffled order within a source is the order of a hash; its leading bits cut a large source into parts.
    parted = numbered.where("size > 0").withColumn("part", F.shiftright("order", 52))
    parts = parted.groupBy("source_no", "part").agg(F.sum("size").alias("n"))
    parts = parts.withColumn("before", F.sum("n").over(Window.partitionBy("source_no").orderBy("part")) - F.col("n"))
    within = Window.partitionBy("source_no", "part").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, 0)
    placed = parted.withColumn("upto", F.sum("size").over(within)).join(parts.drop("n"), ["source_no", "part"])
    placed = placed.withColumn("start", F.col("before") + F.col("upto") - F.col("size"))

    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    cut = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), last)))
    block_start = F.col("block") * block_words
    cut = cut.select(
        "row",
        "doc_id",
        "source_no",
        "block",
        (F.greatest("start", block_start) - block_start).alias("from_word"),
        (F.least(F.col("start") + F.col("size"), block_start + block_words) - block_start).alias("to_word"),
    )

    slots = source_schedule(targets).join(targets.select("source_no", "source", "blocks", "slots", "last_words"), "source_no")
    slots = slots.select(
        "slot",
        "source_no",
        "source",
        F.pmod("rank", "blocks").alias("block"),
        F.when(F.col("rank") == F.col("slots") - 1, F.col("last_words")).otherwise(block_words).alias("limit"),
    )
    pieces = cut.join(slots, ["source_no", "block"]).where("from_word < limit")
    pieces = pieces.select(
        "slot", "source", "doc_id", "row", "from_word", (F.least("to_word", "limit") - F.col("from_word")).alias("words")
    )
    taken = pieces.groupBy("row").agg(F.sum("words").alias("taken"))
    per_row = numbered.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
    return pieces, per_row


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as mixed: each row as many times as the mix takes it, rounded to whole texts.

    Rows that share an identifier are taken alike.
    """
    _, taken = mix_sources(docs)
    key, times = free_name(docs, "mix_key"), free_name(docs, "mix_times")
    whole = F.round(F.col("taken") / F.col("size")).cast("int")
    copies = taken.where("size > 0").groupBy(F.struct("doc_id").alias(key)).agg(F.max(whole).alias(times))
    keyed = docs.withColumn(key, F.struct(F.col("doc_id")))
    repeated = keyed.join(copies.where(F.col(times) > 0), key)
    repeated = repeated.withColumn(times, F.explode(F.array_repeat(F.lit(0), F.col(times))))
    return repeated.select([F.col(f"`{c}`") for c in docs.columns])


def mix_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mix_sources(read_table(spark, data_dir, "documents"))[1]
