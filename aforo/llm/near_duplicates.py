"""Near-duplicate document detection using a multi-index Hamming join on b-bit MinHash signatures.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Use the multi-index to put every pair of representatives with similar signatures in at least one common bucket.
3. Search each bucket in blocks of bounded size. Each task checks distances, verifies edges against the full sets, and
   returns a spanning forest, so a cluster of near duplicates costs one edge per document instead of one per pair.
4. Large (multi-block) buckets overlap heavily, so step 3 only includes a document in its nearest two. If a large
   bucket still has multiple components, compare its blocks pairwise, skipping pairs within its largest component.
   This ensures that every pair that could still merge two components is checked.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from aforo.llm.frames import (
    PassthroughColumns,
    select_id_and_text,
    materialize,
    materialize_to,
)
from aforo.llm.hamming import meeting_groups
from aforo.llm.minhash import SKETCH_SCHEMA, JaccardSimilarity
from aforo.llm.tasks import from_binary, batched_text_udf
from aforo.operators.components import connected_components
from aforo.operators.joins import lookup_join
from aforo.operators.partitions import spread, ensure_parallelism
from aforo.storage import scratch_scope, temporary_folder

# Approximate block size. Long documents are weighted as one member per _SHINGLES_PER_MEMBER shingles.
MEMBERS_PER_BLOCK = 1024
_SHINGLES_PER_MEMBER = 1024

# Each large bucket hashes its members into blocks differently, so membership in two connects the blocks of both.
_NEAREST_LARGE_BUCKETS = 2


def near_duplicate_groups(
    documents: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_members: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A document's shingle set contains the distinct word 5-grams of its full text, with A to Z lowercased. A shorter
    text is a single shingle. Null, empty and blank texts have an empty set and never match.

    Rows with the same id are deduplicated by keeping the text with the largest hash. Rows with a null id are
    excluded. Other columns are ignored, and empty input produces an empty result.
    """
    texts = (
        select_id_and_text(documents)
        .filter(col("doc_id").isNotNull())
        .withColumn("text_hash", xxhash64("text"))
    )
    output_dir = temporary_folder(documents.sparkSession, "near-duplicates")
    with scratch_scope():
        return materialize_to(
            _compute_duplicate_groups(texts, similarity, block_members), str(output_dir)
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`near_duplicate_groups`, preserving all columns.

    Rows with a null id have no document identity, so they are deduplicated by exact text instead.
    """
    groups = near_duplicate_groups(documents, similarity)
    duplicate_ids = groups.filter(col("doc_id") != col("component_id")).select("doc_id")
    passthrough = PassthroughColumns(documents)
    has_id = passthrough["doc_id"].isNotNull()
    text_hash = xxhash64(passthrough["text"].cast("string"))
    keyed = passthrough.rows.withColumn(
        "key", coalesce(passthrough["doc_id"].cast("bigint"), text_hash)
    )
    filtered = keyed.join(
        duplicate_ids, (col("key") == col("doc_id")) & has_id, "left_anti"
    )
    row_number = F.row_number().over(
        Window.partitionBy("key", has_id).orderBy(text_hash.desc())
    )
    return passthrough.restore(
        filtered.withColumn("turn", row_number).filter(col("turn") == 1)
    )


def _compute_duplicate_groups(
    texts: DataFrame, similarity: JaccardSimilarity, block_members: int
) -> DataFrame:
    sketches = materialize(_compute_sketches(texts, similarity), "sketches")
    representatives = materialize(_deduplicate_by_digest(sketches), "originals")
    members = meeting_groups(representatives, similarity.index)
    finder = _ComponentFinder(
        materialize(
            _build_shingle_sets(members, representatives, texts, similarity), "sets"
        ),
        similarity,
        block_members,
    )

    components = finder.components(members)
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    doc_components = lookup_join(components, min_ids, ["component"], "inner")
    digest_components = representatives.join(doc_components, "doc_id", "left").select(
        "digest", _coalesce_with_doc_id("component_id")
    )
    labelled = lookup_join(
        sketches.select("doc_id", "n_shingles", "digest"), digest_components, ["digest"]
    )
    return labelled.select(
        "doc_id", "n_shingles", _coalesce_with_doc_id("component_id")
    )


def _coalesce_with_doc_id(column_name: str) -> Column:
    return coalesce(column_name, "doc_id").alias(column_name)


def _compute_sketches(texts: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    sketch = batched_text_udf(similarity.sketches, SKETCH_SCHEMA)("text")
    sketches = ensure_parallelism(texts, "doc_id").select(
        "doc_id", struct("text_hash", sketch.alias("sketch")).alias("version")
    )
    deduplicated = sketches.groupBy("doc_id").agg(F.max("version").alias("version"))
    return deduplicated.select("doc_id", "version.text_hash", "version.sketch.*")


def _deduplicate_by_digest(sketches: DataFrame) -> DataFrame:
    representative = F.min(
        struct("doc_id", "text_hash", "n_shingles", "signature")
    ).alias("first")
    return (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(representative)
        .select("digest", "first.*")
    )


def _build_shingle_sets(
    members: DataFrame,
    representatives: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Build full shingle sets for candidate documents only, since the sets are larger than the source texts."""
    candidates = representatives.join(
        members.select("doc_id").distinct(), "doc_id"
    ).drop("digest")
    candidate_texts = texts.join(candidates, ["doc_id", "text_hash"]).dropDuplicates(
        ["doc_id", "text_hash"]
    )
    shingles = batched_text_udf(similarity.packed_sets, "binary")("text")
    return candidate_texts.select(
        "doc_id", "n_shingles", "signature", shingles.alias("shingles")
    )


class _ComponentFinder:
    """Finds connected components from exactly verified edges within candidate buckets of any size."""

    def __init__(
        self, sets: DataFrame, similarity: JaccardSimilarity, block_members: int
    ):
        self._sets = sets
        self._similarity = similarity
        self._block_members = block_members

    def components(self, members: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``component`` of every document with at least one edge."""
        weight = ceil(col("n_shingles") / _SHINGLES_PER_MEMBER).alias("weight")
        members = materialize(
            members.join(self._sets.select("doc_id", weight), "doc_id"), "members"
        )
        large_buckets = materialize(self._crowds(members), "crowds")
        if large_buckets.isEmpty():
            return _compute_components(
                self._links_in(_assign_initial_blocks(members, large_buckets))
            )

        large_bucket_members = _join_by_group(members, large_buckets, "left_semi")
        bucket_rank = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(desc("n_keys"), "group")
        )
        is_selected = (bucket_rank <= _NEAREST_LARGE_BUCKETS) | (
            col("doc_id") == col("group")
        )
        selected = (
            large_bucket_members.withColumn("is_taken", is_selected)
            .filter("is_taken")
            .drop("is_taken")
        )
        first_pass = materialize(
            _join_by_group(members, large_buckets, "left_anti").unionByName(selected),
            "first-pass",
        )
        edges = self._links_in(
            _assign_initial_blocks(first_pass, self._crowds(first_pass))
        )
        components = _compute_components(edges)

        labelled = large_bucket_members.join(components, "doc_id", "left")
        labelled = materialize(
            labelled.select(
                "group", "doc_id", "weight", _coalesce_with_doc_id("component")
            ),
            "crowded",
        )
        new_edges = self._links_in(
            self._paired_blocks(
                _merge_groups_by_component(self._still_linkable(labelled))
            )
        )
        return (
            components
            if new_edges.isEmpty()
            else _compute_components(edges.union(new_edges))
        )

    def _crowds(self, members: DataFrame) -> DataFrame:
        block_counts = members.groupBy("group").agg(
            self._n_blocks(F.sum("weight")).alias("n_blocks")
        )
        return block_counts.filter(col("n_blocks") > 1)

    def _n_blocks(self, weight: Column) -> Column:
        return ceil(weight / self._block_members)

    def _links_in(self, assignments: DataFrame) -> DataFrame:
        """Return the spanning forest edges for each ``tile`` of each ``group``."""
        with_shingles = assignments.select("group", "tile", "doc_id", "component").join(
            self._sets, "doc_id"
        )
        similarity = self._similarity
        tiles = spread(with_shingles, "group", "tile").groupBy("group", "tile")
        return materialize(
            tiles.applyInArrow(
                lambda tile: similarity.spanning_links(tile), "a bigint, b bigint"
            ),
            "links",
        )

    def _still_linkable(self, large_bucket_members: DataFrame) -> DataFrame:
        """Return members of multi-component large buckets, excluding those with too many unshared shingles.

        This prunes most documents that only share boilerplate, in linear time and without losing any edges.
        """
        buckets = large_bucket_members.groupBy("group").agg(
            (F.min("component") < F.max("component")).alias("is_divided")
        )
        members = _join_by_group(
            large_bucket_members, buckets.filter("is_divided"), "left_semi"
        )
        sets = self._sets.join(members.select("doc_id").distinct(), "doc_id")
        unpack_udf = arrow_udf(_unpack_shingle_sets, "array<bigint>")
        shingles = sets.select(
            "doc_id", "n_shingles", explode(unpack_udf("shingles")).alias("shingle")
        )
        doc_frequencies = shingles.groupBy("shingle").agg(
            count("*").alias("n_holders"),
            F.min("doc_id").alias("doc_id"),
            F.min("n_shingles").alias("n_shingles"),
        )
        unshared_counts = (
            doc_frequencies.filter(col("n_holders") == 1)
            .groupBy("doc_id", "n_shingles")
            .count()
        )
        unmatchable = unshared_counts.filter(
            100 * col("count")
            > (100 - self._similarity.min_percent) * col("n_shingles")
        )
        return materialize(members.join(unmatchable, "doc_id", "left_anti"), "linkable")

    def _paired_blocks(self, members: DataFrame) -> DataFrame:
        """Pair each block outside the largest component (numbered first) with every block in its bucket."""
        in_largest = col("component") == col("largest")
        n_inside = self._n_blocks(col("weight_inside"))
        n_outside = self._n_blocks(col("weight_outside"))
        block_id = when(in_largest, n_outside + _hash_block_id(n_inside)).otherwise(
            _hash_block_id(n_outside)
        )
        paired_block_ids = sequence(
            lit(0), n_outside + when(in_largest, 0).otherwise(n_inside) - 1
        )
        paired = _join_by_group(
            members, _find_multi_component_groups(members)
        ).withColumn("partner", explode(paired_block_ids))
        return paired.withColumn(
            "tile",
            greatest(block_id, "partner") * n_outside + least(block_id, "partner"),
        )


def _join_by_group(
    members: DataFrame, groups: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``group`` with salting to handle skew, since one bucket may hold a large share of all members."""
    return lookup_join(members, groups, ["group"], how, salt_by=["doc_id"])


def _assign_initial_blocks(members: DataFrame, large_buckets: DataFrame) -> DataFrame:
    """Assign blocks, replicating the document whose id is the bucket id to all of them, which usually connects them."""
    n_blocks = coalesce("n_blocks", lit(1))
    all_blocks = sequence(lit(0), n_blocks - 1)
    hashed_block = array(_hash_block_id(n_blocks))
    tiles = explode(
        when(col("doc_id") == col("group"), all_blocks).otherwise(hashed_block)
    )
    with_block_counts = _join_by_group(members, large_buckets, "left")
    return with_block_counts.withColumn("tile", tiles).withColumn(
        "component", col("doc_id")
    )


def _find_multi_component_groups(members: DataFrame) -> DataFrame:
    """Return multi-component buckets with their ``largest`` component and the total weight inside and outside it."""
    component_weights = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    groups = component_weights.groupBy("group").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        F.max("weight").alias("weight_inside"),
        (F.sum("weight") - F.max("weight")).alias("weight_outside"),
    )
    return groups.filter(col("weight_outside") > 0)


def _merge_groups_by_component(members: DataFrame) -> DataFrame:
    """Merge buckets with the same largest component, so its shingle sets are not shuffled again for each bucket."""
    regrouped = _join_by_group(
        members, _find_multi_component_groups(members)
    ).withColumn("group", col("largest"))
    return materialize(regrouped.select(members.columns).distinct(), "united-crowds")


def _hash_block_id(n_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id", "group"), n_blocks)


def _unpack_shingle_sets(sets: pa.Array) -> pa.Array:
    shingles, offsets = from_binary(sets, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), shingles)


def _compute_components(edges: DataFrame) -> DataFrame:
    labels = connected_components(edges.withColumn("graph", lit(0)), "graph")
    return materialize(
        labels.select(col("node").alias("doc_id"), "component"), "components"
    )
