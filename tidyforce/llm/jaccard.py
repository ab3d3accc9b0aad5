"""Near-duplicate detection with an exact Jaccard similarity self-join on word shingles.

1. Compute a bitmap signature per document. Identical sets are represented by their minimum id.
2. Group documents that share one of their rarest shingles into a *block*. Prefix filtering
   (Chaudhuri, Ganti and Kaushik, 2006) guarantees that any two similar documents share a block.
3. Split blocks into *tiles* of bounded size. Within a tile, set sizes and bit counts give an upper
   bound on each overlap. Only pairs that could reach the threshold are verified by intersecting
   their sorted arrays.

Step 3 runs twice. The first pass checks only each document's best candidate, which connects large
clusters of near duplicates in linear time. The second uses size-banded tiles to cover all pairs
still in different components. No link is missed, and no cluster is expanded into all of its pairs.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidyforce.llm.batches import Batches, iter_rows, slice_batches
from tidyforce.llm.counters import partition_counters, sum_counters
from tidyforce.llm.frames import (
    nest_rows,
    deduplicate_by_id,
    stores_result,
    select_texts_by_id,
    unnest_rows,
)
from tidyforce.llm.shingles import (
    DocumentSignature,
    are_similar,
    bitmap_of,
    iter_candidate_matches,
    shingle_sets,
)
from tidyforce.operators.components import connected_components
from tidyforce.operators.joins import lookup
from tidyforce.sources.workspace import store

# The frequency sketch is only used to order shingles, and the order does not affect the result.
_SKETCH_BITS = 22
_PAIRS_PER_BATCH = 100_000
_LINKS_PER_TASK = 500_000
_OVERLAPPING_TILE_SIZE = 32

# A single scan emits one row per document, followed by each task's partial sketch.
_SCAN = pa.schema(
    {
        "doc": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "bitmap": pa.binary(),
        "part": pa.int32(),
        "counts": pa.binary(),
    }
)


@stores_result
def similar_components(
    docs: DataFrame,
    *,
    threshold: float = 0.75,
    width: int = 5,
    tile_size: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``n_shingles`` and ``component_id`` (its component's minimum id).

    Two documents are linked if the Jaccard similarity of their ``width``-word shingle sets is
    greater than or equal to ``threshold``. ``tile_size`` limits the work per tile and does not
    affect the result.

    Null and empty texts have no shingles and match nothing. Texts are never truncated. Rows with a
    null id are dropped, duplicate ids keep the maximum text, and other columns are ignored. Empty
    input produces an empty result.
    """
    exact_threshold = _as_fraction(threshold)
    doc = F.col("doc")
    texts = select_texts_by_id(docs, id_column, text_column)
    profiles, sketch = _compute_profiles(texts, width)
    duplicates = _find_exact_duplicates(profiles)
    members = _get_block_members(
        _build_prefix_blocks(
            texts, duplicates, sketch, exact_threshold, width, tile_size
        ),
        profiles,
    )

    best_candidates = store(
        _find_candidate_pairs(
            _build_random_tiles(members, tile_size), exact_threshold, best_only=True
        )
    )
    # A document is resolved if it has no candidates and each of its blocks fits in one tile.
    unresolved = best_candidates.select("doc").union(
        members.where(f"members > {tile_size}").select("doc")
    )
    sets = _build_shingle_sets(texts.join(store(unresolved.distinct()), "doc"), width)
    links = _verified(
        best_candidates.where("partner IS NOT NULL"), sets, exact_threshold
    )

    tiles = _build_banded_tiles(
        _get_unresolved_members(members, sets, links), exact_threshold, tile_size
    )
    remaining_links = _verified(
        _find_candidate_pairs(tiles, exact_threshold, best_only=False),
        sets,
        exact_threshold,
    )
    labels = _get_min_component_ids(
        _find_components(duplicates.union(links).union(remaining_links))
    )
    return profiles.join(labels, "doc", "left").select(
        doc.alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("least", doc).alias("component_id"),
    )


@stores_result
def similar_pairs(
    docs: DataFrame,
    *,
    threshold: float = 0.75,
    width: int = 5,
    tile_size: int = 512,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return all links underlying ``similar_components`` as ``low_id``, ``high_id``, ``is_copy``.

    An exact duplicate is linked only to the minimum id with the same shingle set. All links between
    those representatives are returned, so ``n`` near duplicates can produce ``n * n / 2`` rows.
    Nulls, empty texts and duplicate ids are handled as in ``similar_components``.
    """
    exact_threshold = _as_fraction(threshold)
    texts = select_texts_by_id(docs, id_column, text_column)
    profiles, sketch = _compute_profiles(texts, width)
    duplicates = _find_exact_duplicates(profiles)
    members = _get_block_members(
        _build_prefix_blocks(
            texts, duplicates, sketch, exact_threshold, width, tile_size
        ),
        profiles,
    )
    tiles = _build_banded_tiles(
        members.withColumn("component", F.col("doc")), exact_threshold, tile_size
    )
    pairs = store(_find_candidate_pairs(tiles, exact_threshold, best_only=False))
    candidate_ids = store(
        pairs.select(F.explode(F.array("doc", "partner")).alias("doc")).distinct()
    )
    links = _verified(
        pairs,
        _build_shingle_sets(texts.join(candidate_ids, "doc"), width),
        exact_threshold,
    )
    endpoints = F.least("doc", "partner").alias("low_id"), F.greatest(
        "doc", "partner"
    ).alias("high_id")
    duplicate_pairs = duplicates.select(*endpoints, F.lit(True).alias("is_copy"))
    return duplicate_pairs.union(links.select(*endpoints, F.lit(False)))


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep the row with the minimum id in each of the ``similar_components``, unchanged."""
    columns = {"id_column": id_column, "text_column": text_column}
    components = similar_components(docs, **columns, **options)
    # Materialize the ids so Spark knows their size and shuffles the texts only if there are many.
    duplicate_ids = store(
        components.where(F.col(id_column) != F.col("component_id")).select(id_column)
    )
    rows = nest_rows(deduplicate_by_id(docs, **columns), doc=F.col(id_column))
    return unnest_rows(rows.join(duplicate_ids.toDF("doc"), "doc", "left_anti"))


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    return Fraction(str(threshold))


def _get_sketch_indices(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - _SKETCH_BITS)).view(np.int64)


def _build_scan_batch(columns: dict) -> pa.RecordBatch:
    num_rows = len(next(iter(columns.values())))
    null_columns = {field.name: pa.nulls(num_rows, field.type) for field in _SCAN}
    return pa.record_batch(null_columns | columns, schema=_SCAN)


def _compute_profiles(texts: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """Compute each shingle set's size, digest and bitmap, plus a document frequency sketch."""

    def profile_partition(batches: Batches) -> Batches:
        counts = np.zeros(1 << _SKETCH_BITS, np.int64)
        for batch in slice_batches(batches):
            sets = list(shingle_sets(batch["text"], width))
            np.add.at(counts, _get_sketch_indices(np.concatenate(sets)), 1)
            yield _build_scan_batch(
                {
                    "doc": batch["doc"],
                    "size": list(map(len, sets)),
                    "digest": list(map(xxhash.xxh3_128_digest, sets)),
                    "bitmap": list(map(bitmap_of, sets)),
                }
            )
        if counts.any():
            yield _build_scan_batch(partition_counters(counts))

    scanned = store(texts.mapInArrow(profile_partition, from_arrow_schema(_SCAN)))
    sketch = sum_counters(scanned.where("doc IS NULL"), 1 << _SKETCH_BITS)
    return scanned.where("doc IS NOT NULL").drop("part", "counts"), sketch


@stores_result
def _find_exact_duplicates(profiles: DataFrame) -> DataFrame:
    """Link each document to the minimum id with the same non-empty set, excluding self-links."""
    digests = profiles.where("size > 0").select("doc", "digest")
    groups = digests.groupBy("digest").agg(
        F.min("doc").alias("partner"), F.count("*").alias("n")
    )
    linked = lookup(digests, store(groups.where("n > 1")), ["digest"], "inner")
    return linked.where("doc != partner").select("doc", "partner")


@stores_result
def _build_prefix_blocks(
    texts: DataFrame,
    copies: DataFrame,
    sketch: np.ndarray,
    threshold: Fraction,
    width: int,
    tile_size: int,
) -> DataFrame:
    """Group documents that share a prefix shingle, returning ``block`` and ``doc``.

    Near duplicates share many shingles, each of which would produce the same block. Blocks are
    therefore keyed by their minimum and maximum id, and those with the same key are merged.
    """
    frequencies = texts.sparkSession.sparkContext.broadcast(
        np.minimum(sketch, 2**31 - 1).astype(np.int32)
    )
    hot_key_threshold = np.median(sketch) + tile_size

    def get_prefix(shingles: np.ndarray) -> np.ndarray:
        length = len(shingles) - math.ceil(threshold * len(shingles)) + 1
        counts = frequencies.value[_get_sketch_indices(shingles)].astype(np.int64)
        return shingles[
            np.sort(counts << 32 | np.arange(len(shingles)))[:length] & 0xFFFFFFFF
        ]

    def build_postings(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            prefixes = list(map(get_prefix, shingle_sets(batch["text"], width)))
            shingles = np.concatenate(prefixes)
            yield pa.record_batch(
                {
                    "shingle": shingles.view(np.int64),
                    "doc": np.repeat(batch["doc"].to_numpy(), list(map(len, prefixes))),
                    "hot": frequencies.value[_get_sketch_indices(shingles)]
                    > hot_key_threshold,
                }
            )

    # Rare shingles get their id range from a window. To avoid skew, potential hot keys stay spread
    # across partitions and use an aggregation instead.
    shingle_window = Window.partitionBy("shingle", F.when(F.col("hot"), F.col("doc")))
    postings = store(
        texts.mapInArrow(build_postings, "shingle long, doc long, hot boolean")
        .withColumns(
            {
                "low": F.min("doc").over(shingle_window),
                "high": F.max("doc").over(shingle_window),
            }
        )
        .where("hot OR low < high")
    )
    hot_postings = postings.where("hot").select("shingle", "doc")
    id_ranges = hot_postings.groupBy("shingle").agg(
        F.min("doc").alias("low"), F.max("doc").alias("high")
    )
    with_ranges = (
        postings.where("NOT hot")
        .drop("hot")
        .unionByName(lookup(hot_postings, store(id_ranges), ["shingle"]))
    )
    blocks = with_ranges.where("low < high").select(
        F.xxhash64("low", "high").alias("block"), "doc"
    )
    return blocks.distinct().join(copies, "doc", "left_anti")


@stores_result
def _get_block_members(blocks: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return the documents in blocks with multiple ``members``, with their sizes and bitmaps."""
    sizes = (
        blocks.groupBy("block").agg(F.count("*").alias("members")).where("members > 1")
    )
    return lookup(blocks, store(sizes), ["block"], "inner").join(
        profiles.drop("digest"), "doc"
    )


def _assign_chunk(count: str, tile_size: Column | int, *salt_columns: str) -> Column:
    return F.pmod(
        F.xxhash64("doc", "block", *salt_columns), F.ceil(F.col(count) / tile_size)
    )


def _build_random_tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Build one tile per small block, and split large blocks two ways into overlapping tiles.

    Overlapping tiles only need to find one match per document, so they can be much smaller.
    """
    is_large = F.col("members") > tile_size
    salts = F.sequence(F.lit(0), is_large.cast("int"))
    size = F.when(is_large, min(tile_size, _OVERLAPPING_TILE_SIZE)).otherwise(tile_size)
    return members.withColumn("cut", F.explode(salts)).withColumns(
        {
            "tile": F.xxhash64("block", "cut", _assign_chunk("members", size, "cut")),
            "component": F.col("doc"),
            "side": F.lit(None).cast("long"),
        }
    )


@stores_result
def _get_unresolved_members(
    members: DataFrame, sets: DataFrame, links: DataFrame
) -> DataFrame:
    """Label unresolved members by current component, keeping blocks with multiple components."""
    components = _find_components(links).withColumnRenamed("node", "doc")
    labels = sets.join(components, "doc", "left").select(
        "doc", F.coalesce("component", "doc").alias("component")
    )
    labelled = store(members.join(labels, "doc"))
    blocks = labelled.groupBy("block").agg(
        (F.min("component") < F.max("component")).alias("open")
    )
    return lookup(labelled, store(blocks.where("open")), ["block"], "left_semi")


def _build_banded_tiles(
    members: DataFrame, threshold: Fraction, tile_size: int
) -> DataFrame:
    """Build tiles covering every pair in a block that could merge two components.

    Each band spans the size ratio allowed by the threshold, so only equal and adjacent bands are
    compared. Within a band, each large component is a *cell* that needs no internal comparisons,
    and the remaining documents form another cell. Cells are split into chunks, and each tile
    compares a pair of chunks.
    """
    band = F.floor(F.log("size") / math.log(1.001 / threshold))
    banded = members.withColumn("band", band)
    group_keys = ["block", "band", "component"]
    large_components = (
        banded.groupBy(group_keys).count().where(F.col("count") * 4 > tile_size)
    )
    labelled = store(
        lookup(
            banded,
            store(large_components.selectExpr(*group_keys, "component AS bulk")),
            group_keys,
        )
    )
    cell_keys = ["block", "band", "bulk"]
    cell_sizes = store(labelled.groupBy(cell_keys).agg(F.count("*").alias("in_cell")))
    candidate_cells = cell_sizes.select(
        "block",
        F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1)).alias("band"),
        F.col("band").alias("other_band"),
        F.col("bulk").alias("other_bulk"),
        F.ceil(F.col("in_cell") / tile_size).alias("chunks"),
    )
    cell_members = store(lookup(labelled, cell_sizes, cell_keys, nulls_match=True))
    comparisons = (
        lookup(cell_members, candidate_cells, ["block", "band"])
        .where("(bulk = other_bulk) IS NOT TRUE")
        .withColumn("other_chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    )
    chunk_key = F.xxhash64(
        "band", F.isnull("bulk"), "bulk", _assign_chunk("in_cell", tile_size)
    )
    other_key = F.xxhash64(
        "other_band", F.isnull("other_bulk"), "other_bulk", "other_chunk"
    )
    tile = F.xxhash64(
        "block", F.least(chunk_key, other_key), F.greatest(chunk_key, other_key)
    )
    return comparisons.withColumns(
        {"tile": tile, "side": F.when(chunk_key != other_key, chunk_key)}
    )


def _find_candidate_pairs(
    tiles: DataFrame, threshold: Fraction, *, best_only: bool
) -> DataFrame:
    """Return the (``doc``, ``partner``) pairs that pass the bitmap filter.

    With ``best_only``, each document selects one partner per tile, and every document in a
    candidate pair also appears with a null partner.
    """

    def iter_pairs(batches: Batches) -> Iterator[tuple[int, int | None]]:
        for _, rows in itertools.groupby(iter_rows(batches), itemgetter(0)):
            tile = [
                DocumentSignature(
                    doc,
                    size,
                    int.from_bytes(bitmap, "little"),
                    8 * len(bitmap),
                    *labels,
                )
                for _, doc, size, bitmap, *labels in rows
            ]
            candidate_ids = set()
            for doc, partners in iter_candidate_matches(tile, threshold):
                if best_only:
                    candidate_ids.update(partner for _, partner in partners)
                    partners = [min(partners)]
                yield from ((doc, partner) for _, partner in partners)
            yield from ((doc, None) for doc in candidate_ids)

    def build_pair_batches(batches: Batches) -> Batches:
        for pairs in itertools.batched(iter_pairs(batches), _PAIRS_PER_BATCH):
            columns = [pa.array(column, pa.int64()) for column in zip(*pairs)]
            yield pa.record_batch(columns, ["doc", "partner"])

    return (
        tiles.select("tile", "doc", "size", "bitmap", "component", "side")
        .repartition("tile")
        .sortWithinPartitions("tile", "size", "doc")
        .mapInArrow(build_pair_batches, "doc long, partner long")
        .distinct()
    )


@stores_result
def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def shingle_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            sets = [
                shingles.tobytes() for shingles in shingle_sets(batch["text"], width)
            ]
            yield pa.record_batch({"doc": batch["doc"], "shingles": sets})

    return texts.mapInArrow(shingle_partition, "doc long, shingles binary")


@stores_result
def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the candidate pairs whose exact Jaccard similarity meets the threshold."""

    def verify_partition(batches: Batches) -> Batches:
        for batch in batches:
            is_similar = [
                are_similar(
                    *(np.frombuffer(data, np.uint64) for data in pair), threshold
                )
                for pair in iter_rows([batch.select(["shingles", "others"])])
            ]
            yield batch.select(["doc", "partner"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    pairs_with_sets = pairs.join(sets.toDF("partner", "others"), "partner").join(
        sets, "doc"
    )
    return pairs_with_sets.mapInArrow(verify_partition, "doc long, partner long")


def _find_components(links: DataFrame) -> DataFrame:
    """Find connected components of the link graph.

    Each task contracts all of its links, so coalescing into larger partitions saves passes.
    """
    return connected_components(links.coalesce(1 + links.count() // _LINKS_PER_TASK))


def _get_min_component_ids(labels: DataFrame) -> DataFrame:
    min_ids = store(labels.groupBy("component").agg(F.min("node").alias("least")))
    return lookup(labels, min_ids, ["component"]).selectExpr("node AS doc", "least")
