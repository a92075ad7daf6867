"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Documents with identical n-gram sets collapse into one node, so duplicates are never compared.
2. Nodes are shuffled on their signature's band hashes. Nodes that share a bucket are candidates.
3. Candidates are partitioned into blocks of bounded size, co-locating neighbours. A *tile* is a
   pair of blocks that share a band, and holds only the nodes that share one. Every candidate pair
   thus belongs to exactly one tile, and large buckets are split across tasks rather than capped.
4. Each tile verifies its pairs against their full n-gram sets and emits one row per node.
"""

from dataclasses import dataclass
from math import ceil, log

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from salesift.functions.records import alias_columns
from salesift.llm.frames import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    unnest_rows,
    nest_rows_with_key,
    materialize_and_clean_shuffle,
)
from salesift.llm.minhash import MinHasher
from salesift.operators.components import find_connected_components
from salesift.operators.joins import filter_bloom_matches, lookup_join
from salesift.operators.skew import with_group_aggregates
from salesift.sources.scratch import materialize_result

# Approximate maximum number of nodes per block, regardless of text length.
_BLOCK_NODES = 1000


@dataclass(frozen=True)
class JaccardJoin:
    """Link documents whose word n-gram sets have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability. Pairs below the threshold are never linked. ``max_hashes`` limits the
    signature length. ``block_ngrams`` controls the block size and doesn't affect the result.

    Words are compared after ASCII lowercasing, and long texts are not truncated. A text with fewer
    than ``ngram`` words is a single n-gram; a null or blank text has none and is never linked.
    Duplicate rows count as one document. If an id has several texts, only the one with the smallest
    hash is compared. Rows with a null id are not compared. Empty input produces empty output.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_ngrams: int = 250_000

    def banding(self) -> tuple[int, int]:
        """Return the number of LSH bands and rows per band.

        To minimize false positives, use the most rows that reach ``recall`` within ``max_hashes``.
        """
        if self.ngram < 1 or not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "ngram must be positive, and threshold and recall between 0 and 1"
            )
        for rows_per_band in range(self.max_hashes, 0, -1):
            miss_prob = 1 - self.threshold**rows_per_band
            if miss_prob ** (self.max_hashes // rows_per_band) <= 1 - self.recall:
                return (
                    ceil(log(1 - self.recall) / log(miss_prob)) if miss_prob else 1
                ), rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall}"
        )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Add ``class_id`` and ``n_links``, the number of other documents similar to each one.

        ``class_id`` is the smallest id in the document's connected component, so an unlinked
        document gets its own id.
        """
        return unnest_rows(
            self._with_classes(docs),
            class_id=F.coalesce("class_id", F.col("row.doc_id").cast("long")),
            n_links=F.coalesce("n_links", F.lit(0)),
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each class and deduplicate its rows."""
        is_representative = F.col("class_id").isNull() | (
            F.col("class_id") == F.col("doc_key")
        )
        dedup_window = Window.partitionBy(*ROW_KEY, "row.doc_id").orderBy(
            F.hash(F.to_json("row"))
        )
        representatives = self._with_classes(docs).filter(is_representative)
        return unnest_rows(
            representatives.withColumn(
                "copy", F.row_number().over(dedup_window)
            ).filter("copy = 1")
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for all linked, distinct n-gram sets.

        Each set is represented by its smallest id. The number of pairs is quadratic in the size of
        a near-duplicate group, so prefer :meth:`classes` where possible.
        """
        texts = _select_texts(nest_rows_with_key(docs))
        hasher = self._hasher()
        return self._tiles(
            _deduplicate_signatures(self._signatures(texts)), texts
        ).applyInArrow(
            lambda tile: hasher.list_links(tile),
            "left_id long, right_id long, similarity double",
        )

    def _hasher(self) -> MinHasher:
        return MinHasher(self.ngram, self.threshold, *self.banding())

    def _with_classes(self, docs: DataFrame) -> DataFrame:
        keyed_rows = nest_rows_with_key(docs)
        spark = docs.sparkSession
        linked_docs = materialize_result(
            spark, lambda: self._linked(_select_texts(keyed_rows)), "classes"
        )
        has_id = F.col("row.doc_id").isNotNull()
        result_columns = {
            name: F.when(has_id, F.col(name)) for name in ("class_id", "n_links")
        }
        return keyed_rows.join(linked_docs, ROW_KEY, "left").withColumns(result_columns)

    def _linked(self, texts: DataFrame) -> DataFrame:
        """Return the class id and link count of each document with at least one link."""
        signatures = self._signatures(texts)
        nodes = _deduplicate_signatures(signatures)
        hasher = self._hasher()
        tile_links = self._tiles(nodes, texts).applyInArrow(
            lambda tile: hasher.summarize_links(tile),
            "doc_key long, leader long, links long",
        )
        tile_links = materialize_and_clean_shuffle(tile_links, "links")
        components = find_connected_components(tile_links, "doc_key", "leader").select(
            "doc_key", "root"
        )
        link_counts = tile_links.groupBy("doc_key").agg(F.sum("links").alias("links"))
        n_links = F.col("copies") - 1 + F.coalesce("links", F.lit(0))
        node_classes = nodes.join(
            components.join(link_counts, "doc_key"), "doc_key", "left"
        ).select(
            "digest",
            *alias_columns(class_id=F.coalesce("root", "doc_key"), n_links=n_links),
        )
        linked_nodes = node_classes.filter("n_links > 0")
        linked_docs = lookup_join(
            signatures, linked_nodes, "digest", spread_by="doc_key", how="inner"
        )
        return linked_docs.select(*ROW_KEY, "class_id", "n_links")

    def _signatures(self, texts: DataFrame) -> DataFrame:
        signatures = texts.mapInArrow(
            self._hasher().sign,
            f"{ROW_KEY_SCHEMA}, digest binary, size long, bands array<long>",
        )
        min_signature = F.min(F.struct("text_hash", "digest", "size", "bands")).alias(
            "first"
        )
        doc_signatures = (
            signatures.groupBy("doc_key")
            .agg(min_signature)
            .select("doc_key", "first.*")
        )
        return materialize_and_clean_shuffle(doc_signatures, "signatures")

    def _tiles(self, nodes: DataFrame, texts: DataFrame) -> GroupedData:
        load = F.greatest("size", F.lit(self.block_ngrams // _BLOCK_NODES)).alias(
            "load"
        )
        node_bands = nodes.select("doc_key", load, F.explode("bands").alias("band"))
        collisions = with_group_aggregates(
            node_bands, ["band"], members=F.count("*"), first=F.min("doc_key")
        )
        collisions = materialize_and_clean_shuffle(
            collisions.filter("members > 1"), "buckets"
        )

        blocking_keys = collisions.groupBy("doc_key").agg(
            *alias_columns(home=F.min("first"), load=F.max("load"))
        )
        blocking_keys = with_group_aggregates(
            materialize_and_clean_shuffle(blocking_keys, "homes"),
            ["home"],
            total=F.sum("load"),
        )
        salt = F.pmod(F.xxhash64("doc_key"), F.ceil(F.col("total") / self.block_ngrams))
        blocks = blocking_keys.select(
            "doc_key", F.xxhash64("home", salt).alias("block")
        )
        block_assignments = materialize_and_clean_shuffle(
            collisions.select("doc_key", "band").join(blocks, "doc_key"), "blocks"
        )

        # Join each node to the blocks in its buckets, not to every member. Spark splits skewed buckets.
        bucket_blocks = block_assignments.groupBy(
            "band", F.col("block").alias("other")
        ).count()
        tile_assignments = block_assignments.join(bucket_blocks, "band").filter(
            "other != block or count > 1"
        )
        tile_assignments = tile_assignments.select(
            "doc_key", "block", "other"
        ).distinct()
        candidates = filter_bloom_matches(
            texts, block_assignments.select("doc_key")
        ).join(
            tile_assignments.join(nodes.select(*ROW_KEY, "copies", "bands"), "doc_key"),
            ROW_KEY,
        )
        tile_key = {
            "low": F.least("block", "other"),
            "high": F.greatest("block", "other"),
        }
        return candidates.withColumns(tile_key).groupBy(*tile_key)


def _select_texts(keyed_rows: DataFrame) -> DataFrame:
    return keyed_rows.filter("row.doc_id is not null").select(
        *ROW_KEY, F.col("row.text").alias("text")
    )


def _deduplicate_signatures(signatures: DataFrame) -> DataFrame:
    """Return the document with the smallest id per n-gram set, with the count in ``copies``."""
    representative = F.min(F.struct(*ROW_KEY, "size", "bands"))
    nodes = signatures.groupBy("digest").agg(
        *alias_columns(first=representative, copies=F.count("*"))
    )
    return materialize_and_clean_shuffle(
        nodes.select("digest", "copies", "first.*"), "nodes"
    )
