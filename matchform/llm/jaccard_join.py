"""Jaccard similarity self-join on word n-gram sets, using MinHash LSH banding.

1. Deduplicate documents with identical n-gram sets, keeping one representative per set.
2. Bucket the representatives by band hash. Only hashes are shuffled.
3. Drop singleton buckets and buckets with the same members as a bucket in an earlier band.
4. Shuffle the remaining members' full sets to their buckets for comparison. Large buckets are
   split into blocks, and each pair of blocks (a tile) is one matrix product in a single task.
5. Count each pair only in the first band it shares. A tile emits each member's link count and
   one edge towards its cluster, so the pairs of a dense cluster are never materialized.

Near-duplicates of one text would still take quadratic time. Since Jaccard distance is a metric,
all sets within half the maximum distance of a pivot form a clique, whose links can be counted
without pairwise comparison.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from matchform.llm.batches import map_texts
from matchform.llm.components import find_component_roots
from matchform.llm.ragged import Ragged
from matchform.llm.shingles import SHINGLE_WORDS, Banding, hash_shingles
from matchform.llm.texts import text_or_empty
from matchform.llm.tiles import list_links, summarize_links
from matchform.operators.pruning import split_by_keys
from matchform.operators.rows import alias_columns
from matchform.operators.skew import salted_lookup_join
from matchform.sources.scratch import materialize


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `n`-word shingle sets have Jaccard similarity of at least `threshold`.

    There are no false positives. A pair exactly at the threshold is found with probability
    `recall`, which rises with similarity. `max_hashes` limits the signature length. The block
    sizes limit memory per task and don't affect the result.

    Case and punctuation are ignored. A text with fewer than `n` words only matches the same words,
    and a text with no words only matches an identical text, so all null and empty texts are
    duplicates. Rows that share a `doc_id` count as one document, represented by one of their
    texts. Rows with a null `doc_id` can't be referenced and are never linked.
    """

    n: int = SHINGLE_WORDS
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_documents: int = 768
    block_shingles: int = 2**20

    @cached_property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return one row per document: `doc_id`, `class_id`, `n_links` and `representative`.

        A class is a connected component, identified by its minimum id. `n_links` counts the other
        documents that meet the threshold, including exact duplicates. The representative is the
        minimum id with the same shingle set. Rows with a null id have a null class.
        """
        members_df, sets_df = self._distinct_sets(docs)
        summaries_df = self._link_counts(docs, sets_df)
        degrees_df = summaries_df.groupBy("node").agg(F.sum("n_links").alias("near"))
        set_classes_df = _with_class_id(
            sets_df, find_component_roots(summaries_df.drop("n_links"))
        )
        set_classes_df = set_classes_df.join(degrees_df, "node", "left").select(
            "digest",
            "class_id",
            (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.col("node").alias("representative"),
        )
        classes_df = salted_lookup_join(
            members_df.select("doc_id", "digest"), set_classes_df, ["digest"], "doc_id"
        )
        null_id_df = docs.filter(F.col("doc_id").isNull()).select(
            "doc_id", F.lit(0).alias("n_links")
        )
        return classes_df.drop("digest").unionByName(
            null_id_df, allowMissingColumns=True
        )

    def links(self, docs: DataFrame) -> DataFrame:
        """Return each link between representatives once, as `left_id` < `right_id` and `jaccard`.

        The output is quadratic for dense clusters. `classes` counts links without listing them.
        """
        _, sets_df = self._distinct_sets(docs)
        return self._links(docs, sets_df, _assign_all_tiles(self._in_buckets(sets_df)))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep one row per class (the one with the minimum id) and all rows with null ids.

        Link counts aren't needed, so even a huge near-duplicate cluster takes roughly linear time.
        """
        members_df, sets_df = self._distinct_sets(docs)
        set_classes_df = _with_class_id(sets_df, self._roots(docs, sets_df))
        is_root = F.col("doc_id") == F.col("class_id")
        classes_df = salted_lookup_join(
            members_df, set_classes_df, ["digest"], "doc_id"
        )
        duplicates_df = classes_df.filter(~is_root | (F.col("n_rows") > 1))
        duplicates_df = duplicates_df.select(
            "doc_id", "text_hash", is_root.alias("stays")
        )
        duplicates_df = materialize(duplicates_df, "contested")
        candidates_df, unique_df = split_by_keys(docs, duplicates_df, "doc_id")
        packed_df = candidates_df.select("doc_id", F.struct("*").alias("row"))
        should_keep = F.col("stays") & (
            F.xxhash64(text_or_empty("row.text")) == F.col("text_hash")
        )
        retained_df = packed_df.join(duplicates_df, "doc_id", "left").filter(
            F.coalesce(should_keep, F.lit(True))
        )
        return unique_df.union(retained_df.dropDuplicates(["doc_id"]).select("row.*"))

    def _link_counts(self, docs: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Return summaries that count each link once, skipping most comparisons within cliques."""
        bucketed_df = materialize(self._in_buckets(sets_df), "placed")
        large_buckets_df = bucketed_df.filter("n_blocks > 1")
        small_assignments_df = _assign_all_tiles(bucketed_df.filter("n_blocks = 1"))
        if large_buckets_df.isEmpty():
            return self._summaries(docs, sets_df, small_assignments_df)

        pivots_df = self._close_pivots(docs, sets_df, large_buckets_df)
        sets_df = sets_df.join(pivots_df, "doc_id", "left")
        sets_df = sets_df.withColumn("clique", F.coalesce("pivot", "doc_id"))
        inter_clique_df = self._summaries(
            docs,
            sets_df,
            small_assignments_df.union(self._beyond_main(large_buckets_df, pivots_df)),
        )

        members_df = sets_df.select("doc_id", "clique", "copies").join(
            large_buckets_df, "doc_id", "left_semi"
        )
        members_df = materialize(members_df, "cliques")
        totals_df = members_df.groupBy("clique").agg(F.sum("copies").alias("total"))
        intra_clique_df = salted_lookup_join(
            members_df, totals_df, ["clique"], "doc_id"
        )
        return inter_clique_df.union(
            intra_clique_df.select("doc_id", "clique", F.col("total") - F.col("copies"))
        )

    def _close_pivots(
        self, docs: DataFrame, sets_df: DataFrame, large_buckets_df: DataFrame
    ) -> DataFrame:
        """Return `doc_id` and `pivot` for sets within half the maximum distance of their pivot.

        A set's pivot is the member of its buckets whose own large buckets total the most blocks.
        Each pivot gets a new bucket, where the sets assigned to it are compared only with it.
        """
        weights_df = large_buckets_df.groupBy("doc_id").agg(
            F.sum("n_blocks").alias("weight")
        )
        top_member = F.max(F.struct("weight", "doc_id")).alias("typical")
        bucket_pivots_df = (
            large_buckets_df.join(weights_df, "doc_id")
            .groupBy("bucket")
            .agg(top_member)
        )
        candidates_by_doc = salted_lookup_join(
            large_buckets_df, bucket_pivots_df, ["bucket"], "doc_id"
        ).groupBy("doc_id", "n_shingles")
        is_pivot = F.col("doc_id") == F.col("bucket")
        n_blocks = F.col("n_blocks")
        doc_pivots_df = candidates_by_doc.agg(
            F.max("typical").doc_id.alias("bucket")
        ).filter(~is_pivot)
        doc_pivots_df = materialize(doc_pivots_df, "chosen")

        sizes_df = doc_pivots_df.groupBy("bucket").agg(
            F.ceil(self._load()).alias("n_blocks")
        )
        members_df = salted_lookup_join(
            doc_pivots_df.drop("n_shingles"), sizes_df, ["bucket"], "doc_id"
        )
        bucketed_df = members_df.unionByName(
            sizes_df.withColumn("doc_id", F.col("bucket"))
        )
        block_id = F.when(is_pivot, n_blocks).otherwise(_block(n_blocks))
        start = F.when(is_pivot, 0).otherwise(n_blocks)
        end = F.when(is_pivot, n_blocks).otherwise(n_blocks + 1)
        assignments_df = _with_block_range(
            bucketed_df.withColumn("band", F.lit(0)), block_id, start, end
        )
        close_links_df = self._links(docs, sets_df, assignments_df).filter(
            F.col("jaccard") > (1 + self.threshold) / 2
        )
        join_keys = {
            "left_id": F.least("doc_id", "bucket"),
            "right_id": F.greatest("doc_id", "bucket"),
        }
        verified_df = doc_pivots_df.withColumns(join_keys).join(
            close_links_df, list(join_keys), "left_semi"
        )
        return materialize(
            verified_df.select("doc_id", F.col("bucket").alias("pivot")), "pivots"
        )

    def _roots(self, docs: DataFrame, sets_df: DataFrame) -> DataFrame:
        """Find connected components, skipping most pairs already known to be connected.

        Within-block comparisons connect a dense cluster, as each band assigns blocks differently.
        In a large bucket, only members outside its largest component then need a full comparison.
        """
        bucketed_df = materialize(self._in_buckets(sets_df), "placed")
        block_id = _block(F.col("n_blocks"))
        intra_block_df = self._summaries(
            docs,
            sets_df,
            _with_block_range(bucketed_df, block_id, block_id, block_id + 1),
        )
        roots_df = find_component_roots(intra_block_df.drop("n_links"))
        large_buckets_df = bucketed_df.filter(F.col("n_blocks") > 1)
        if large_buckets_df.isEmpty():
            return roots_df
        inter_block_df = self._summaries(
            docs, sets_df, self._beyond_main(large_buckets_df, roots_df)
        )
        return find_component_roots(roots_df.union(inter_block_df.drop("n_links")))

    def _beyond_main(
        self, large_buckets_df: DataFrame, roots_df: DataFrame
    ) -> DataFrame:
        """Assign tiles covering all pairs in a bucket except those within its largest component."""
        large_buckets_df = large_buckets_df.join(
            roots_df.toDF("doc_id", "root"), "doc_id", "left"
        )
        large_buckets_df = materialize(
            large_buckets_df.withColumn("root", F.coalesce("root", "doc_id")), "crowded"
        )
        loads_df = large_buckets_df.groupBy("bucket", "root").agg(
            self._load().alias("load")
        )
        plans_df = loads_df.groupBy("bucket").agg(
            F.max(F.struct("load", "root")).root.alias("main"),
            F.ceil(F.max("load")).alias("n_inside"),
            F.ceil(F.sum("load") - F.max("load")).alias("n_outside"),
        )
        n_inside = F.col("n_inside")
        n_outside = F.col("n_outside")
        members_df = salted_lookup_join(
            large_buckets_df,
            materialize(plans_df.filter(n_outside > 0)),
            ["bucket"],
            "doc_id",
        )
        is_inside = F.col("root") == F.col("main")
        block_id = F.when(is_inside, n_outside + _block(n_inside)).otherwise(
            _block(n_outside)
        )
        end = F.when(is_inside, n_outside).otherwise(n_outside + n_inside)
        return _with_block_range(members_df, block_id, F.lit(0), end)

    def _summaries(
        self, docs: DataFrame, sets_df: DataFrame, assignments_df: DataFrame
    ) -> DataFrame:
        summaries_df = self._tiles(docs, sets_df, assignments_df).applyInArrow(
            lambda tile: summarize_links(tile, self.threshold),
            "node bigint, towards bigint, n_links bigint",
        )
        return materialize(summaries_df, "tiles")

    def _links(
        self, docs: DataFrame, sets_df: DataFrame, assignments_df: DataFrame
    ) -> DataFrame:
        return self._tiles(docs, sets_df, assignments_df).applyInArrow(
            lambda tile: list_links(tile, self.threshold),
            "left_id bigint, right_id bigint, jaccard double",
        )

    def _distinct_sets(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each document's set `digest`, and each set's representative, count and buckets."""
        schema = "digest string, n_shingles int, buckets array<bigint>"
        signatures_df = map_texts(
            _with_text_hash(docs), self._sign, schema, keep=["doc_id", "text_hash"]
        )
        signatures_df = materialize(signatures_df, "signatures")
        members_df = signatures_df.groupBy("doc_id").agg(
            F.min("text_hash").alias("text_hash"),
            F.min_by("digest", "text_hash").alias("digest"),
            F.count("*").alias("n_rows"),
        )
        members_df = materialize(members_df, "members")
        representatives_df = members_df.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("text_hash", "doc_id").alias("text_hash"),
            F.count("*").alias("copies"),
        )
        sets_df = signatures_df.drop("digest").join(
            representatives_df, ["doc_id", "text_hash"]
        )
        sets_df = materialize(sets_df.dropDuplicates(["doc_id", "text_hash"]), "sets")
        return members_df, sets_df.withColumn("clique", F.col("doc_id"))

    def _load(self) -> Column:
        """Return a group's size in blocks. Sets are never split, so each counts as at most one."""
        shingle_load = (
            F.sum(F.least("n_shingles", F.lit(self.block_shingles)))
            / self.block_shingles
        )
        return F.greatest(F.count("*") / self.block_documents, shingle_load)

    def _in_buckets(self, sets_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `band`, `bucket` and `n_blocks` for the buckets that need comparing."""
        bands = F.posexplode("buckets").alias("band", "bucket")
        banded_df = sets_df.select("doc_id", "n_shingles", bands)
        buckets_df = banded_df.groupBy("bucket").agg(
            F.min("band").alias("band"),
            F.count("*").alias("n_members"),
            F.bit_xor(F.xxhash64("doc_id")).alias("membership"),
            F.ceil(self._load()).alias("n_blocks"),
        )
        distinct_buckets_df = (
            buckets_df.filter(F.col("n_members") > 1)
            .groupBy("membership", "n_members", "n_blocks")
            .agg(F.min_by("bucket", "band").alias("bucket"))
        )
        distinct_buckets_df = materialize(
            distinct_buckets_df.select("bucket", "n_blocks"), "buckets"
        )
        pruned_df, _ = split_by_keys(banded_df, distinct_buckets_df, "bucket")
        return salted_lookup_join(
            pruned_df, distinct_buckets_df, ["bucket"], spread_by="doc_id"
        )

    def _tiles(
        self, docs: DataFrame, sets_df: DataFrame, assignments_df: DataFrame
    ) -> GroupedData:
        """Group the full shingle sets by bucket and block pair."""
        keep_cols = ["doc_id", "copies", "clique", "buckets", "places"]
        doc_assignments_df = assignments_df.groupBy("doc_id").agg(
            F.collect_list("place").alias("places")
        )
        candidates_df = sets_df.join(doc_assignments_df, "doc_id").select(
            "text_hash", *keep_cols
        )
        candidates_df = materialize(candidates_df, "candidates")
        pruned_df, _ = split_by_keys(
            docs.select("doc_id", "text"), candidates_df, "doc_id"
        )
        join_keys = ["doc_id", "text_hash"]
        texts_df = (
            _with_text_hash(pruned_df)
            .join(candidates_df, join_keys)
            .dropDuplicates(join_keys)
        )
        bucketed_df = map_texts(
            texts_df, self._pack_sets, "shingles binary", keep=keep_cols
        ).select(
            "doc_id", "copies", "clique", "buckets", "shingles", F.inline("places")
        )
        tiled_df = bucketed_df.select(
            *("doc_id", "copies", "clique", "shingles", "bucket", "block"),
            F.slice("buckets", 1, F.col("band")).alias("earlier_buckets"),
            F.explode(F.sequence("first", F.col("end") - 1)).alias("opposite"),
        )
        tile_keys = {
            "low": F.least("block", "opposite"),
            "high": F.greatest("block", "opposite"),
        }
        return tiled_df.withColumns(tile_keys).groupBy("bucket", *tile_keys)

    def _sign(self, texts: pa.StringArray) -> list:
        sets = hash_shingles(texts, self.n).distinct()
        buckets = self.banding.buckets(sets)
        bucket_lists = Ragged.of_sizes(
            buckets.ravel(), np.full(len(sets), self.banding.bands)
        )
        return [
            list(map(xxhash.xxh3_128_hexdigest, sets)),
            sets.sizes,
            bucket_lists.to_arrow(),
        ]

    def _pack_sets(self, texts: pa.StringArray) -> list:
        return [[row.tobytes() for row in hash_shingles(texts, self.n).distinct()]]


def _with_text_hash(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id, and add `text_hash` to distinguish texts that share an id."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"),
        "text",
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def _with_class_id(sets_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    nodes_df = sets_df.select("digest", F.col("doc_id").alias("node"), "copies")
    return nodes_df.join(roots_df, "node", "left").withColumn(
        "class_id", F.coalesce("root", "node")
    )


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id", "bucket"), n_blocks)


def _with_block_range(
    bucketed_df: DataFrame, block_id: Column, start: Column, end: Column
) -> DataFrame:
    """Assign each set a `place` per bucket: its block and the range of blocks to compare with."""
    assignment = F.struct(
        "bucket",
        "band",
        *alias_columns({"block": block_id, "first": start, "end": end}),
    )
    return bucketed_df.select("doc_id", assignment.alias("place"))


def _assign_all_tiles(bucketed_df: DataFrame) -> DataFrame:
    return _with_block_range(
        bucketed_df, _block(F.col("n_blocks")), F.lit(0), F.col("n_blocks")
    )
