"""Near duplicates by b-bit MinHash.

A document is the set of its pairs of neighbouring words. For each of many hash
functions the smallest hash over the set is found; sets agree on it as often as
they are similar. Bands of whole minima find candidates. Only two bits of
each mixed minimum are kept for judging them: the share of equal bits, corrected
for chance, estimates the similarity. What may be similar enough is confirmed on
the whole sets.

Documents with equal sets are one node. A bucket of candidates is never paired
off in full: its members are compared with one hub first, and only members that
are still in different components after that are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.text import same_text, saved, text_key
from demandcast.llm.words import Words, blocks, chain_hashes, mix, split_words
from demandcast.session import ship_package
from demandcast.sources.tables import read_table

#: With 32 bands of 6 minima, a pair of similarity 0.8 is missed once in 17,000 times.
BANDS, BAND_ROWS = 32, 6
HASHES = BANDS * BAND_ROWS
BIT_WORDS = HASHES // 64
#: Nodes of a component above which the rest is compared with it in blocks, and sets in a block.
LARGE, BLOCK_SETS = 64, 512
#: Nodes of small components in one band up to which they are compared pair by pair; more are compared in blocks.
PAIRED = 16
#: An estimate from 192 minima is rarely (once in 40,000 times) this much too low.
ESTIMATE_MARGIN = 0.15

SIGNATURES = "doc_id long, text_key long, n_shingles long, node long, bands array<long>, bits array<long>"


def shingles(words: Words, text: int, size: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles; a text with fewer words is one shingle."""
    own = words.hashes[words.first[text] : words.first[text + 1]]
    return np.unique(chain_hashes(own, max(min(size, len(own)), 1)))


def minima(items: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    draw = np.random.default_rng(7)
    factors = draw.integers(0, 1 << 32, (HASHES, 1), np.uint32) | np.uint32(1)
    shifts = draw.integers(0, 1 << 32, (HASHES, 1), np.uint32)
    low = (items >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for begin in range(0, len(low), 4096):
        np.minimum(out, (low[begin : begin + 4096] * factors + shifts).min(1), out=out)
    return out


def signatures(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        words = split_words(batch["text"], fold_case=True)
        sets = [shingles(words, text, size) for text in range(batch.num_rows)]
        smallest = np.array([minima(own) for own in sets], np.uint32).reshape(-1, HASHES)
        bands = np.zeros((len(sets), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for row in range(BAND_ROWS):
            bands = mix(bands + smallest[:, row::BAND_ROWS])
        # The low bits of two shingles' hashes agree under all functions or none, so they are mixed with the others first.
        mixed = mix(smallest.astype(np.uint64))
        planes = [np.packbits(mixed >> np.uint64(bit) & np.uint64(1), axis=1).view(np.int64) for bit in (0, 1)]
        nodes = np.array([mix(mix(own) + np.uint64(len(own))).sum(dtype=np.uint64) for own in sets], np.uint64)
        yield pa.record_batch(
            [
                batch["doc_id"],
                batch["text_key"],
                pa.array([len(own) for own in sets], pa.int64()),
                pa.array(mix(nodes).view(np.int64)),
                pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                pa.array(list(np.hstack(planes)), pa.list_(pa.int64())),
            ],
            ["doc_id", "text_key", "n_shingles", "node", "bands", "bits"],
        )


def shingle_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        words = split_words(batch["text"], fold_case=True)
        sets = [shingles(words, text, size).tobytes() for text in range(batch.num_rows)]
        yield pa.record_batch([batch["node"], pa.array(sets, pa.binary())], ["node", "items"])


def similar_sets(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose sets share at least ``percent`` hundredths of their union."""
    for batch in batches:
        keep = []
        for a, b in zip(batch["a_items"], batch["b_items"], strict=True):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = np.sort(np.concatenate([a, b]), kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def links_between_blocks(group: pa.Table, percent: int) -> pa.Table:
    """Links between similar sets of two blocks, only as many as join their components."""
    inside = np.asarray(group["inside"])
    nodes, component = np.asarray(group["node"]), group["component"].to_numpy().copy()
    sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group["items"].combine_chunks()]
    left = np.flatnonzero(inside)
    own = [sets[k] for k in left]
    sizes = np.array([len(x) for x in own])
    known, number = np.unique(np.concatenate([*own, np.empty(0, np.uint64)]), return_inverse=True)
    found = []
    for k in np.flatnonzero(~inside) if own else ():
        if (component[left] == component[k]).all():
            continue
        at = np.searchsorted(known, sets[k])
        at = at[known[np.minimum(at, len(known) - 1)] == sets[k]]
        marked = np.zeros(len(known), np.int64)
        marked[at] = 1
        shared = np.add.reduceat(marked[number], np.cumsum(sizes) - sizes)
        for other in left[100 * shared >= percent * (sizes + len(sets[k]) - shared)]:
            if component[other] != component[k]:
                found.append((nodes[other], nodes[k]))
                component[component == component[other]] = component[k]
    return pa.table(np.array(found, np.int64).reshape(-1, 2).T.tolist(), pa.schema([("a", pa.int64()), ("b", pa.int64())]))


def dealt(nodes: DataFrame, inside: bool, own: str, other: str, first: Column, last: Column) -> DataFrame:
    """Deal the nodes of each target into its blocks ``own``, each sent to the blocks ``first`` to ``last`` of ``other``."""
    place = F.pmod(F.hash("node"), F.col(own)).alias(own)
    facing = F.explode(F.sequence(first.cast("long"), last)).alias(other)
    return nodes.select("target", "node", "component", F.lit(inside).alias("inside"), place, facing)


def large_component_blocks(placed: DataFrame, found: DataFrame, large: DataFrame) -> DataFrame:
    """Blocks of each large component against blocks of the nodes outside that share a band with it."""
    near = placed.join(large, "component").select("band", F.col("component").alias("target")).distinct()
    outside = placed.join(near, "band").where("component != target and (not is_large or component > target)")
    outside = saved(outside.select("node", "component", "target").distinct(), "outside")
    counts = outside.groupBy("target").count().join(large, F.col("target") == F.col("component"))
    blocks_of = {"rows": F.ceil(F.col("size") / BLOCK_SETS), "columns": F.ceil(F.col("count") / BLOCK_SETS)}
    plan = saved(counts.withColumns(blocks_of).select("target", "rows", "columns"), "blocks")
    members = found.withColumn("target", F.col("component")).join(plan, "target")
    outside = outside.join(plan, "target")
    return dealt(members, True, "rows", "columns", F.lit(0), F.col("columns") - 1).unionByName(
        dealt(outside, False, "columns", "rows", F.lit(0), F.col("rows") - 1)
    )


def wide_band_blocks(wide: DataFrame) -> DataFrame:
    """Blocks of each wide band's nodes against each other, every two blocks once."""
    nodes = wide.withColumn("target", F.col("band"))
    nodes = nodes.withColumns(dict.fromkeys(("rows", "columns"), F.ceil(F.col("width") / BLOCK_SETS)))
    own = F.pmod(F.hash("node"), F.col("rows"))
    return dealt(nodes, True, "rows", "columns", own, F.col("columns") - 1).unionByName(
        dealt(nodes, False, "columns", "rows", F.lit(0), own)
    )


def estimate(a: Column, b: Column) -> Column:
    """Similarity from the low bits of the minima; a quarter of unequal minima agrees by chance."""
    unequal = sum(
        (F.bit_count(a[k].bitwiseXOR(b[k]).bitwiseOR(a[k + BIT_WORDS].bitwiseXOR(b[k + BIT_WORDS]))) for k in range(BIT_WORDS)),
        F.lit(0),
    )
    return 1 - unequal / HASHES * 4 / 3


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node (columns ``a, b``) can reach: ``node, component``.

    Every round takes the smallest component among the neighbours and then that
    component's own, so long chains shorten by half and more each time.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = saved(both, "links")
    found = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    found = saved(found, "components")
    while True:
        near = both.join(found, F.col("b") == F.col("node")).groupBy(F.col("a").alias("near")).agg(F.min("component").alias("least"))
        step = found.join(near, F.col("node") == F.col("near")).select(
            "node", F.col("component").alias("before"), F.least("component", "least").alias("next")
        )
        jump = found.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        after = saved(
            step.join(jump, "next").select("node", "before", F.least("next", "beyond").alias("component")), "components"
        )
        found = after.select("node", "component")
        if after.where("component != before").isEmpty():
            return found


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by similar texts.

    ``docs`` has a whole-number ``doc_id`` and ``text``; other columns are
    ignored. Words are separated by ASCII white space, A-Z count as a-z, and a
    text's set holds its distinct runs of ``shingle_words`` words (a shorter text
    is one run). Two texts are linked if their sets share ``percent`` hundredths
    of their union. One row per input row: ``doc_id, n_shingles, component_id``
    (the smallest id that links lead to), ``kept`` (this row has that id) and
    ``text_key``. Null and empty texts have no set and no links. A null id comes
    after all others. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key("text").alias("text_key"))
    signed = saved(rows.mapInArrow(lambda batches: signatures(batches, shingle_words), SIGNATURES), "signatures")
    place = F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_key")
    nodes = signed.where("n_shingles > 0").groupBy("node").agg(
        F.min(place).alias("place"), F.first("bands").alias("bands"), F.first("bits").alias("bits")
    )
    nodes = saved(nodes, "nodes")
    bands = nodes.select("node", F.explode("bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub != other")
    members = saved(bands.join(hubs.select("band", "hub"), "band"), "candidates")

    # Whole sets only of the texts that share a band with another.
    needed = members.select("node").distinct().join(nodes.select("node", "place"), "node")
    needed = needed.select("node", F.col("place.doc_id").alias("_id"), F.col("place.text_key").alias("_text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text"))
    sets = rows.join(needed, same).select("node", "text")
    sets = sets.mapInArrow(lambda batches: shingle_sets(batches, shingle_words), "node long, items binary")
    sets = saved(sets.dropDuplicates(["node"]), "shingle-sets")
    bits = nodes.select("node", "bits")
    least = percent / 100 - ESTIMATE_MARGIN

    def side(frame: DataFrame, name: str) -> DataFrame:
        return frame.withColumnsRenamed({"node": name, **{c: f"{name}_{c}" for c in frame.columns if c != "node"}})

    def confirmed(pairs: DataFrame) -> DataFrame:
        whole = pairs.select("a", "b").join(side(sets, "b"), "b").join(side(sets, "a"), "a")
        return whole.mapInArrow(lambda batches: similar_sets(batches, percent), "a long, b long")

    def grouped(links: DataFrame) -> DataFrame:
        """Every candidate node with its component."""
        own = F.coalesce("component", "node").alias("component")
        return saved(members.select("node").distinct().join(components(links), "node", "left").select("node", own), "grouped")

    starred = members.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    starred = starred.join(side(bits, "a"), "a").join(side(bits, "b"), "b")
    starred = starred.withColumn("estimate", estimate(F.col("a_bits"), F.col("b_bits"))).where(F.col("estimate") >= least)
    starred = saved(starred.select("a", "b", "estimate"), "hub-pairs")
    # First each node with its most similar hub, then with other hubs if they are in another component still.
    links = saved(confirmed(starred.groupBy("b").agg(F.max_by("a", "estimate").alias("a"))), "similar")
    found = grouped(links)
    apart = starred.join(side(found, "a"), "a").join(side(found, "b"), "b").where("a_component != b_component")
    links = links.union(saved(confirmed(apart), "similar"))
    found = grouped(links)
    # Last, whatever shares a band across components: large components and wide bands in blocks, else pair by pair.
    sizes = found.groupBy("component").agg(F.count("*").alias("size"))
    large = saved(sizes.where(F.col("size") > LARGE), "large-components")
    placed = members.select("band", "node").join(found, "node")
    split = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    placed = (
        placed.join(split.select("band"), "band")
        .join(large.select("component", F.lit(True).alias("is_large")), "component", "left")
        .withColumn("is_large", F.coalesce("is_large", F.lit(False)))
    )
    placed = saved(placed, "open-bands")
    small = placed.where("not is_large")
    small = saved(small.join(small.groupBy("band").agg(F.count("*").alias("width")), "band"), "small-components")
    narrow = small.where(F.col("width") <= PAIRED).join(bits, "node").withColumnRenamed("band", "key")
    alike = (
        side(narrow, "a")
        .join(side(narrow, "b"), F.col("a_key") == F.col("b_key"))
        .where("a_component < b_component")
        .where(estimate(F.col("a_bits"), F.col("b_bits")) >= least)
    )
    links = links.union(saved(confirmed(alike.select("a", "b").distinct()), "similar"))
    in_blocks = large_component_blocks(placed, found, large).unionByName(wide_band_blocks(small.where(F.col("width") > PAIRED)))
    in_blocks = in_blocks.join(sets, "node").groupBy("target", "rows", "columns")
    links = links.union(saved(in_blocks.applyInArrow(lambda group: links_between_blocks(group, percent), "a long, b long"), "similar"))
    found = components(links)

    labelled = signed.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    # Written first, so that Spark can split a component with very many documents in the join.
    smallest = saved(smallest, "smallest-ids")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        labelled.join(smallest, "component", "left")
        .withColumn("component_id", component_id)
        .select(
            "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_key"
        )
    )


def distinct_documents(docs: DataFrame, **options: int) -> DataFrame:
    """One document of each group of near duplicates, with the columns of ``docs``."""
    gone = near_duplicates(docs, **options).where("not kept")
    gone = gone.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text"))
    return docs.join(gone, same_text(docs, gone), "left_anti")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share four fifths of their word pairs."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2)
