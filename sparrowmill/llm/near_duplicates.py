"""Near-duplicate document clustering using LSH banding of HyperMinHash sketches.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Representatives that share a band become candidates. Each is first compared within a tile of its likely
   duplicates, which connects even a very large cluster at linear cost.
3. Every band bucket that still spans multiple clusters is then searched exhaustively in bounded-size tiles,
   skipping pairs within its largest cluster.

Candidate pairs are never materialised as rows: each tile only reports which of its clusters should be merged.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    signum,
    struct,
    when,
    xxhash64,
)

from sparrowmill.llm import hyperminhash
from sparrowmill.llm.batches import (
    apply_text_kernel,
    pack_rows,
    to_struct_array,
    unpack_rows,
)
from sparrowmill.llm.components import connected_components, with_component_id
from sparrowmill.llm.ragged import RaggedArray
from sparrowmill.llm.shingle_tiles import (
    BOTH_SIDES,
    SimilaritySettings,
    find_verified_edges,
)
from sparrowmill.llm.tables import document_digest, replicate_documents
from sparrowmill.llm.words import mix64
from sparrowmill.operators.joins import lookup_join
from sparrowmill.session import run_concurrently
from sparrowmill.sources.scratch import checkpoint, checkpoint_to_parquet

# Each document counts as at least this many shingles when sizing blocks, which also bounds the rows per block.
MIN_DOCUMENT_LOAD = 2048


def cluster_near_duplicates(
    docs: DataFrame,
    likeness: SimilaritySettings = SimilaritySettings(),
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster documents (doc_id, text), returning doc_id, n_shingles, component_id, kept and digest for each row.

    Documents are linked if their full shingle sets are similar. ``component_id`` is the smallest id in the connected
    component, and the document with that id is marked ``kept``. Texts that are null or have no words are never
    linked. Neither are rows with a null id, which are kept and get a null component. Rows with the same id share a
    component. Empty input returns no rows and extra columns are ignored. ``block_rows`` controls the work per task
    and never drops candidates.
    """
    texts = docs.select("doc_id", document_digest().alias("digest"), "text")
    sketch = apply_text_kernel(
        partial(_compute_sketches, likeness),
        "text",
        "n_shingles long, set_digest binary, registers binary",
    )
    sketches = checkpoint_to_parquet(
        texts.withColumn("sketch", sketch).select("doc_id", "digest", "sketch.*"),
        "sketches",
    )
    eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    representatives = _deduplicate_shingle_sets(eligible)
    duplicate_sets = representatives.where("rows > 1").select(
        "set_digest", col("doc_id").alias("original")
    )
    exact_edges = lookup_join(
        eligible.select("doc_id", "set_digest"), duplicate_sets, ["set_digest"]
    ).select("doc_id", "original")
    components = connected_components(
        exact_edges.union(
            _find_near_duplicate_edges(
                representatives, texts, likeness, block_rows * MIN_DOCUMENT_LOAD
            )
        )
    )
    clusters = with_component_id(
        sketches.select("doc_id", "n_shingles", "digest"), components, "doc_id"
    )
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return clusters.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept"), "digest"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the documents that ``cluster_near_duplicates`` keeps, unchanged, with one row per (doc_id, text)."""
    clusters = cluster_near_duplicates(docs, likeness)
    grouped = clusters.groupBy(
        "doc_id", "digest", col("kept").cast("long").alias("copies")
    )
    return replicate_documents(
        docs, checkpoint(grouped.agg(count("*").alias("rows")).where("rows != copies"))
    )


def _compute_sketches(likeness: SimilaritySettings, texts: pa.Array) -> pa.Array:
    shingle_sets = likeness.shingle_sets(texts)
    set_digests = pack_rows(
        np.column_stack(
            [
                shingle_sets.sums(shingle_sets.values),
                shingle_sets.sums(mix64(shingle_sets.values)),
            ]
        )
    )
    return to_struct_array(
        n_shingles=shingle_sets.sizes,
        set_digest=set_digests,
        registers=pack_rows(hyperminhash.sketch(shingle_sets)),
    )


def _band_buckets(registers: pa.Array) -> pa.Array:
    keys = hyperminhash.band_keys(unpack_rows(registers, np.uint16))
    return RaggedArray.of_sizes(
        keys.ravel(), np.full(len(keys), hyperminhash.BANDS)
    ).to_arrow()


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return the lowest-id document per shingle set, with the set's row count (``rows``) and band buckets."""
    first_doc = F.min(struct("doc_id", "digest", "n_shingles", "registers")).alias(
        "first"
    )
    deduplicated = sketches.groupBy("set_digest").agg(
        first_doc, count("*").alias("rows")
    )
    buckets = arrow_udf(_band_buckets, "array<long>")("first.registers")
    return checkpoint_to_parquet(
        deduplicated.select("set_digest", "rows", "first.*", buckets.alias("buckets")),
        "originals",
    )


def _find_near_duplicate_edges(
    representatives: DataFrame,
    texts: DataFrame,
    likeness: SimilaritySettings,
    block_load: int,
) -> DataFrame:
    """Return edges that connect all similar representatives sharing a band."""
    load = greatest("n_shingles", lit(MIN_DOCUMENT_LOAD)).alias("load")
    banded = representatives.select(
        "doc_id", "digest", load, posexplode("buckets").alias("band", "bucket")
    )
    shared_buckets = (
        banded.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), count("*").alias("rows"))
        .where("rows > 1")
    )
    # Materialise this join separately so adaptive query execution can split skewed buckets.
    members = checkpoint_to_parquet(
        banded.join(
            checkpoint(shared_buckets.drop("rows")).hint("shuffle_hash"), "bucket"
        ),
        "buckets",
    )
    candidates = checkpoint(
        members.groupBy("doc_id", "digest", "load").agg(F.min("leader").alias("leader"))
    )

    def filter_to_candidates(df: DataFrame, *columns: str) -> DataFrame:
        matched = lookup_join(
            df.select("digest", *columns), candidates.select("digest"), ["digest"]
        )
        return checkpoint(matched.dropDuplicates(["digest"]))

    sketches, texts = run_concurrently(
        representatives.sparkSession,
        partial(filter_to_candidates, representatives, "n_shingles", "registers"),
        partial(filter_to_candidates, texts, "text"),
    )
    components = connected_components(
        find_verified_edges(
            _assign_tiles_by_min_neighbour(candidates, block_load),
            sketches,
            texts,
            likeness,
        )
    )
    tile_assignments = _assign_tiles_by_bucket(
        with_component_id(members, components, "doc_id"), block_load
    )
    return components.union(
        find_verified_edges(tile_assignments, sketches, texts, likeness)
    )


def _num_blocks(load: Column, block_load: int) -> Column:
    return ceil(load / block_load)


def _assign_tiles_by_min_neighbour(candidates: DataFrame, block_load: int) -> DataFrame:
    """Assign candidates to tiles by ``leader``, the smallest doc_id in any of their buckets.

    Large groups are split across a tree of tiles, with a small sample of each tile replicated to its parent.
    """
    block_counts = candidates.groupBy("leader").agg(
        _num_blocks(F.sum("load"), block_load).alias("blocks")
    )
    joined = lookup_join(
        candidates, checkpoint(block_counts.where("blocks > 1")), ["leader"], "left"
    )
    block = pmod("digest", coalesce("blocks", lit(1)))
    is_replicated = pmod(xxhash64("digest"), lit(block_load)) < 8 * col("load")
    blocks = array_distinct(
        array(block, when(is_replicated, shiftright(block, 3)).otherwise(block))
    )
    return joined.withColumn("block", explode(blocks)).select(
        xxhash64("leader", "block").alias("tile"),
        lit(0).alias("band"),
        lit(BOTH_SIDES).alias("side"),
        col("doc_id").alias("component_id"),
        "digest",
    )


def _assign_tiles_by_bucket(members: DataFrame, block_load: int) -> DataFrame:
    """Assign each bucket's members to tiles so that every pair from different clusters shares a tile.

    The bucket's largest cluster goes in the trailing (major) blocks and all other members in the leading (minor)
    blocks. Each minor block is paired with itself and every later block.
    """
    cluster_loads = members.groupBy("bucket", "component_id").agg(
        F.sum("load").alias("load")
    )
    buckets = cluster_loads.groupBy("bucket").agg(
        F.max(struct("load", "component_id"))["component_id"].alias("largest"),
        _num_blocks(F.max("load"), block_load).alias("major_blocks"),
        _num_blocks(F.sum("load") - F.max("load"), block_load).alias("minor_blocks"),
    )
    unresolved = lookup_join(
        members, checkpoint(buckets.where("minor_blocks > 0")), ["bucket"]
    )
    is_major = col("component_id") == col("largest")
    minor_blocks = col("minor_blocks")
    major_blocks = col("major_blocks")
    block = when(is_major, minor_blocks + pmod("digest", major_blocks)).otherwise(
        pmod("digest", minor_blocks)
    )
    last_paired_block = (
        when(is_major, minor_blocks).otherwise(minor_blocks + major_blocks) - 1
    )
    paired = unresolved.withColumn(
        "partner", explode(sequence(lit(0).cast("long"), last_paired_block))
    )
    return paired.select(
        xxhash64("bucket", least(block, "partner"), greatest(block, "partner")).alias(
            "tile"
        ),
        "band",
        signum(block - col("partner")).cast("int").alias("side"),
        "component_id",
        "digest",
    )
