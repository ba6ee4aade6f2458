"""Near-duplicate detection with BagMinHash signatures.

A text is the multiset of its runs of five words. Its signature holds, per
component, the earliest event of Poisson processes that run over each shingle
and weight: weights are cut into levels that double in width, each level has a
process of its own, and an event counts where it falls below the shingle's
weight. Two signatures agree in a component with exactly the probability of
the weighted Jaccard similarity of the texts.

Texts that agree in a band of components become candidates, and candidates
are linked when their multisets really overlap enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import keep_rows, normalised
from orderlens.llm.graphs import components
from orderlens.session import cut_lineage
from orderlens.sources import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two texts of similarity 0.8 miss each other in all 30 bands of 5 once in 150,000 times.
BANDS = 30
BAND_ROWS = 5
# A bucket whose texts have up to so many shingles (16 MB) is searched by one task.
TASK_SHINGLES = 2**21
# How finely shingles are told apart to find the rare ones, and sizes to find partners.
RARITY_SLOTS = 2**20
SIZE_STEPS = 16
# Stands for a null identifier: such rows come after all others.
LAST_ID = 2**63 - 1
ODD = np.uint64(0x9E3779B97F4A7C15)


def scrambled(x: np.ndarray) -> np.ndarray:
    """64-bit numbers turned into others that look random (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit ones."""
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def shingles(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the runs of ``width`` words; a shorter text is one run, a text without words has none."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    inside = (raw != 32) & ((raw < 9) | (raw > 13))
    if not inside.any():
        return np.empty(0, dtype=np.uint64)
    raw, inside = raw[inside.argmax() :], inside[inside.argmax() :]
    starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
    # A word's hash is the sum of its scrambled bytes, each with its place in the word.
    place = np.arange(len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    letters = scrambled((place.astype(np.uint64) << np.uint64(8)) + raw) * inside
    words = scrambled(np.add.reduceat(letters, starts))
    width = min(width, len(words))
    runs = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for i in range(width):
        runs = runs * ODD + words[i : i + len(runs)]
    return np.sort(scrambled(runs))


def signature(bag: np.ndarray, size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """The earliest event time of each component, for a sorted array of shingle hashes with repeats."""
    shingle, weight = np.unique(bag, return_counts=True)
    low, width = np.zeros(len(shingle)), np.ones(len(shingle))
    levels = [(shingle, low, width, weight)]
    level = 1
    while (over := weight > 2 ** (level - 1)).any():
        size_of_level = np.full(over.sum(), 2.0 ** (level - 1))
        levels.append((shingle[over] + np.full(over.sum(), level, np.uint64) * ODD, size_of_level, size_of_level, weight[over]))
        level += 1
    seed, low, width, weight = (np.concatenate(x) for x in zip(*levels, strict=True))
    seed, time, first = scrambled(seed), np.zeros(len(seed)), np.full(size, np.inf)
    event = 0
    while len(seed):
        # A few events at once where processes are few, so that short texts need few steps.
        ahead = max(1, -(-8 * size // len(seed)))
        draw = scrambled(seed[:, None] + np.arange(event + 1, event + ahead + 1, dtype=np.uint64) * ODD)
        gaps = -np.log(uniform(draw)) / width[:, None]
        gaps[:, 0] += time
        times = np.cumsum(gaps, axis=1)
        draw = scrambled(draw + ODD)
        counts = low[:, None] + uniform(draw) * width[:, None] < weight[:, None]
        component = (scrambled(draw + ODD) % np.uint64(size)).astype(np.int64)
        np.minimum.at(first, component[counts], times[counts])
        event += ahead
        going = times[:, -1] < first.max()
        seed, time, low, width, weight = seed[going], times[going, -1], low[going], width[going], weight[going]
    return first


def _signed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        marks, bands, sizes = [], [], []
        for text in batch["text"]:
            bag = shingles(text)
            marks.append(xxhash.xxh3_128_digest(bag.tobytes()))
            sizes.append(len(bag))
            rows = signature(bag).view(np.uint64).reshape(BANDS, BAND_ROWS) if len(bag) else np.empty((0, BAND_ROWS), np.uint64)
            mixed = np.arange(len(rows), dtype=np.uint64)
            for column in rows.T:
                mixed = scrambled(mixed * ODD + column)
            bands.append(mixed.view(np.int64))
        yield batch[["doc_id", "text_sha256"]].assign(mark=marks, bands=bands, size=sizes)


def _bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each text's shingles as a set: a repeated shingle is told apart by how often it came before."""
    for batch in batches:
        bags = []
        for text in batch["text"]:
            bag = shingles(text)
            turn = np.arange(len(bag)) - np.searchsorted(bag, bag)
            bags.append(scrambled(bag + turn.astype(np.uint64) * ODD).view(np.int64))
        yield pd.DataFrame({"text_no": batch["text_no"], "bag": bags})


def spanning_links(group: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links (a, b) that join all documents of ``group`` (text_no, bag) that links of ``similarity`` join.

    Goes from each document found to those not found yet, so every further
    search is over what no link has reached so far.
    """
    ids, sizes = group["text_no"].to_numpy(), group["bag"].map(len).to_numpy()
    words, codes = np.unique(np.concatenate(group["bag"].tolist()), return_inverse=True)
    bags = np.split(codes, np.cumsum(sizes)[:-1])
    left, wanted, found, links = np.arange(len(ids)), np.zeros(len(words), dtype=bool), [], []
    while len(left):
        if not found:
            found, codes, left = [left[0]], codes[sizes[left[0]] :], left[1:]
            continue
        one = found.pop()
        wanted[bags[one]] = True
        common = np.add.reduceat(wanted[codes], np.cumsum(sizes[left]) - sizes[left], dtype=np.int64)
        wanted[bags[one]] = False
        near = common >= similarity * (sizes[one] + sizes[left] - common) - 1e-9
        if near.any():
            links.append(pd.DataFrame({"a": ids[one], "b": ids[left[near]]}))
            found.extend(left[near])
            codes, left = codes[np.repeat(~near, sizes[left])], left[~near]
    return pd.concat(links) if links else pd.DataFrame({"a": [], "b": []}, dtype=np.int64)


def links_within(buckets: DataFrame, bags: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join all that is similar within each of ``buckets`` (bucket, text_no)."""
    sets = buckets.groupBy("bucket").agg(F.sort_array(F.collect_list("text_no")).alias("docs")).select("docs").distinct()
    listed = sets.select(F.xxhash64("docs").alias("set"), F.explode("docs").alias("text_no"))
    return listed.join(bags, "text_no").groupBy("set").applyInPandas(lambda g: spanning_links(g, similarity), "a long, b long")


def rare_shingle_buckets(bags: DataFrame, similarity: float) -> DataFrame:
    """bucket, text_no, size and reach: a bucket for every pair of ``bags`` (text_no, bag) of at least ``similarity``.

    All shingles have one order, rare ones first. A pair meets in the bucket of
    its first common shingle, which must come early in both texts, or too
    little would be left to agree in. ``reach`` is the largest size of a text
    that the rest can still be similar enough to. Rarity is counted for slots
    of hashes, which only changes how large buckets get.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(RARITY_SLOTS, dtype=np.int64)
        for batch in batches:
            for bag in batch["bag"]:
                np.add.at(total, bag & (RARITY_SLOTS - 1), 1)
        slots = np.flatnonzero(total)
        yield pd.DataFrame({"slot": slots, "n": total[slots]})

    counted = bags.select("bag").mapInPandas(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    common = np.zeros(RARITY_SLOTS, dtype=np.int64)
    common[counted["slot"].to_numpy()] = counted["n"].to_numpy()

    def early(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text_no, bag in zip(batch["text_no"], batch["bag"], strict=True):
                size = len(bag)
                first = bag[np.lexsort((bag, common[bag & (RARITY_SLOTS - 1)]))][: int(size - similarity * size + 1e-6) + 1]
                reach = (1 + similarity) / similarity * (size - np.arange(len(first))) - size + 1e-6
                yield pd.DataFrame({"bucket": first, "text_no": text_no, "size": size, "reach": reach})

    return bags.mapInPandas(early, "bucket long, text_no long, size long, reach double")


def with_partners(members: DataFrame) -> DataFrame:
    """``members`` (bucket, text_no, size, reach) whose bucket has a size within their reach that reaches them too."""
    step = F.floor(F.log("size") * SIZE_STEPS)
    sizes = members.groupBy("bucket", step.alias("step")).agg(
        F.min("size").alias("least"), F.max("reach").alias("most"), F.count(F.lit(1)).alias("n")
    )
    sizes = sizes.groupBy("bucket").agg(F.collect_list(F.struct("least", "most")).alias("sizes"), F.sum("n").alias("n"))
    sizes = cut_lineage(sizes.where("n > 1").drop("n"), "bucket-reaches")
    fits = F.exists("sizes", lambda s: (s["least"] <= F.col("reach")) & (s["most"] >= F.col("size")))
    return members.join(sizes, "bucket").where(fits).select("bucket", "text_no", "size")


def by_load(members: DataFrame, task_shingles: int) -> tuple[DataFrame, DataFrame]:
    """``members`` of buckets that one task can search, and those of larger ones with the bucket's smallest text as ``first``."""
    smallest = F.min(F.struct("size", "text_no"))["text_no"].alias("first")
    sizes = members.groupBy("bucket").agg(smallest, F.count(F.lit(1)).alias("n"), F.sum("size").alias("load"))
    sizes = cut_lineage(sizes.where("n > 1").drop("n"), "bucket-sizes")
    small = F.col("load") <= task_shingles
    return members.join(sizes.where(small), "bucket").select("bucket", "text_no"), members.join(sizes.where(~small), "bucket")


def in_pieces(left: DataFrame, task_shingles: int) -> DataFrame:
    """Buckets (bucket, text_no) of about ``task_shingles`` in which every two texts of a group meet, unless both are near.

    ``left`` has first (the group), text_no, size and near.
    """
    count = F.ceil(2 * F.sum("size") / task_shingles)
    def pieces(rows: Column) -> Column:
        return F.ceil(2 * F.sum(F.when(rows, F.col("size")).otherwise(0)) / task_shingles)

    near = F.col("near")
    groups = cut_lineage(left.groupBy("first").agg(pieces(near).alias("n_near"), pieces(~near).alias("n_far")), "group-pieces")
    turn = F.xxhash64("text_no")
    # Far texts have the first pieces and meet all; near ones have the rest and meet the far ones.
    own = F.when(near, F.col("n_far") + F.pmod(turn, "n_near")).otherwise(F.pmod(turn, "n_far"))
    last = F.col("n_far") - 1 + F.when(near, 0).otherwise(F.col("n_near"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), last))
    met = left.join(groups, "first").select("first", "text_no", own.alias("own"), other.alias("other"))
    return met.select(F.xxhash64("first", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"), "text_no")


def similar_links(members: DataFrame, bags: DataFrame, similarity: float, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Links (a, b) that join all texts of at least ``similarity`` that share a bucket of ``members`` (bucket, text_no, size).

    A bucket of up to ``task_shingles`` is searched within one task. Texts of
    larger ones are dealt anew by their rarest shingles, where all that are
    similar meet. Where that leaves large buckets, their smallest text is
    compared with all others. With the distance 1 - similarity, which obeys the
    triangle inequality, two texts at distances x and y from it are at least
    abs(x - y) apart. So only texts that could still have a link outside its
    group go on, and those are compared piece by piece, every piece with every
    other. No step leaves out a pair that could add to what is joined.
    """
    small, large = by_load(members, task_shingles)
    found = links_within(small, bags, similarity)
    crowd = large.select("text_no").distinct()
    if crowd.isEmpty():
        return found
    crowd = cut_lineage(bags.join(crowd, "text_no", "left_semi"), "crowded-bags")
    dealt = cut_lineage(with_partners(rare_shingle_buckets(crowd, similarity)), "rare-shingles")
    small, large = by_load(dealt, task_shingles)
    found = found.unionByName(links_within(small, crowd, similarity))
    led = cut_lineage(large.where("text_no <> first").select("text_no", "first", "size").distinct(), "led-texts")
    if led.isEmpty():
        return found
    reach = 1 - similarity
    both = led.join(crowd, "text_no").join(crowd.select(F.col("text_no").alias("first"), F.col("bag").alias("first_bag")), "first")
    common = F.size(F.array_intersect("bag", "first_bag"))
    measured = both.select("text_no", "first", "size", common.alias("common"), (F.size("bag") + F.size("first_bag")).alias("sizes"))
    distance = 1 - F.col("common") / (F.col("sizes") - F.col("common"))
    near = F.col("distance") <= reach + 1e-12
    measured = measured.select("text_no", "first", "size", distance.alias("distance")).withColumn("near", near)
    measured = cut_lineage(measured, "led-distances")
    found = found.unionByName(measured.where("near").select(F.col("text_no").alias("a"), F.col("first").alias("b")))
    nearest = measured.where("NOT near").groupBy("first").agg(F.min("distance").alias("nearest"))
    left = measured.join(cut_lineage(nearest, "led-nearest"), "first")
    left = left.where(~F.col("near") | (F.col("distance") >= F.col("nearest") - reach - 1e-12))
    left = cut_lineage(left.select("first", "text_no", "size", "near"), "led-left")
    return found.unionByName(links_within(in_pieces(left, task_shingles), crowd, similarity))


def classified(docs: DataFrame, id_col: str, text_col: str, similarity: float, task_shingles: int) -> DataFrame:
    """What :func:`near_copies` returns, with text_sha256 of the normalised text, which tells apart rows that share a doc_id."""
    order = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(LAST_ID))
    text = F.col(f"`{text_col}`")
    texts = docs.select(
        order.alias("doc_id"), F.sha2(normalised(text), 256).alias("text_sha256"), F.coalesce(text, F.lit("")).alias("text")
    )
    schema = "doc_id long, text_sha256 string, mark binary, bands array<long>, size long"
    signed = cut_lineage(texts.mapInPandas(_signed, schema), "signatures")
    row = F.struct("doc_id", "text_sha256")
    first = F.min_by(F.struct("bands", "size"), row).alias("first")
    distinct = signed.groupBy("mark").agg(F.min(row).alias("own"), first).select("mark", "own", "first.*")
    # Texts are numbered in the order of their first rows, so that the smallest number leads a group.
    distinct = cut_lineage(distinct.orderBy("own").withColumn("text_no", F.monotonically_increasing_id()), "distinct-texts")
    members = distinct.select(F.explode("bands").alias("bucket"), "text_no", "size")
    shared = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    members = members.join(cut_lineage(shared, "shared-buckets"), "bucket")
    members = cut_lineage(members, "bucket-members")
    wanted = distinct.join(members.select("text_no").distinct(), "text_no", "left_semi").select("own.*", "text_no")
    bags = texts.join(wanted, ["doc_id", "text_sha256"]).select("text_no", "text").mapInPandas(_bags, "text_no long, bag array<long>")
    groups = components(similar_links(members, cut_lineage(bags, "bags"), similarity, task_shingles))
    named = distinct.join(groups, distinct["text_no"] == groups["node"], "left")
    named = named.select("mark", "own", "text_no", F.coalesce("component", "text_no").alias("class_no"))
    leaders = distinct.select(F.col("text_no").alias("class_no"), F.col("own.doc_id").alias("class_id"))
    leads = F.when(F.col("text_no") == F.col("class_no"), F.col("own.text_sha256")).alias("kept_sha256")
    named = cut_lineage(named.join(leaders, "class_no").select("mark", "class_id", leads), "classes")
    by_id = signed.select("doc_id", "text_sha256", "mark").join(named, "mark")
    kept = (F.col("doc_id") == F.col("class_id")) & F.col("text_sha256").eqNullSafe(F.col("kept_sha256"))
    given = [F.when(F.col(c) != LAST_ID, F.col(c)).alias(c) for c in ("doc_id", "class_id")]
    return by_id.select(*given, kept.alias("kept"), "text_sha256")


def near_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    task_shingles: int = TASK_SHINGLES,
) -> DataFrame:
    """Per input row: doc_id, class_id (the smallest doc_id of its group) and kept (whether it is the group's first row).

    Texts are linked when the multisets of their five-word runs have a weighted
    Jaccard similarity of at least ``similarity``; groups are what links join.
    Texts with the same runs are one text here. Texts under five words are
    equal or different; null, empty and blank texts form one group. Rows that
    share an identifier, or have none, are judged each by its own text; null
    identifiers come last. Rows that repeat both identifier and text are
    answered alike. An empty table gives an empty result. ``task_shingles``
    bounds what one task compares, not what is found.
    """
    return classified(docs, id_col, text_col, similarity, task_shingles).drop("text_sha256")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest doc_id."""
    found = classified(docs, "doc_id", "text", SIMILARITY, TASK_SHINGLES)
    return keep_rows(docs, found.where("kept").select("doc_id", "text_sha256"))


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are nearly the same as others, and which one of each group stays."""
    return near_copies(read_table(spark, data_dir, "documents"))
