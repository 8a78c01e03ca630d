"""Self-join a corpus on the Jaccard similarity of word n-grams.

1. Documents with identical n-grams are deduplicated into one *text* with a count of ``copies``.
2. Texts are shuffled on their MinHash band hashes. A bucket is identified by its minimum text id,
   its *pivot*, and buckets with the same pivot form a group. Similar texts share most pivots, so a
   text is replicated to a few groups rather than once per band.
3. In a large group, texts very close to a common centre form a *clique*. Jaccard distance is a
   metric, so they are all pairwise linked and their links are counted without comparisons. When
   only clusters are needed, a link to the group's most central text, its *hub*, is enough.
4. All other candidates are verified on their full n-gram sets, in tiles of bounded size. A pair is
   assigned to the group of the first band in which it collides, so it is counted once. A tile
   emits one row per linked text, never the pairs.
5. Connected components turn the links into clusters, identified by ``class_id``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    map_from_entries,
    map_values,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from streetpulse.llm.common.arrays import binary_array, list_array, mix64, reduce_lists
from streetpulse.llm.common.corpus import (
    IdSet,
    KeySummary,
    rows_per_shuffle_partition,
    select_id_and_text,
    deduplicate_by_key,
)
from streetpulse.llm.common.tasks import split_batches, iter_sorted_groups
from streetpulse.llm.duplicates.minhash import (
    Banding,
    intersection_sizes,
    ngram_sets,
    word_ngrams,
)
from streetpulse.operators.components import connected_components, find_component_roots
from streetpulse.operators.ranking import top_n_per_group
from streetpulse.workspace import write_scratch_table

_TEXTS_PER_CENTRE = 15
_TILES_PER_BATCH = 256
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, target recall and tile size limits for the join.

    ``recall`` is the probability of finding a pair exactly at ``threshold``; it is higher for more
    similar pairs. A tile compares two blocks, each limited to roughly ``block_texts`` texts and
    ``block_bytes`` bytes.
    """

    ngram_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_texts: int = 1_024
    block_bytes: int = 4 << 20

    @property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)


def jaccard_join(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their n-gram sets reaches the threshold.
    ``n_links`` counts a document's neighbours, including exact duplicates. ``class_id`` is the minimum
    id in its connected component. Text is split on ASCII whitespace, and A to Z are lowercased.

    A text shorter than one n-gram is linked only to texts with the same words. Null texts and texts
    without words have no links. Rows are deduplicated by id, keeping the maximum text. Rows with a
    null id are ignored, and empty input returns no rows.
    """
    return _join(documents, similarity, _with_cliques)


def cluster_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the same ``doc_id`` and ``class_id`` as ``jaccard_join``, without counting links.

    Near-duplicates of one original are compared with it rather than with each other, so their cost
    stays linear regardless of their pairwise distances.
    """
    return _join(documents, similarity, _with_star_clusters).drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster: the document with the smallest id, with all its columns.

    Rows with a null id are preserved.
    """
    duplicate_ids = (
        cluster_duplicates(documents, similarity)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    return IdSet(duplicate_ids).drop(deduplicate_by_key(documents))


def _join(
    documents: DataFrame,
    similarity: SimilarityConfig,
    assign_cliques: Callable[[DataFrame, DataFrame, SimilarityConfig], DataFrame],
) -> DataFrame:
    """Run the similarity self-join.

    Texts given the same ``clique`` by ``assign_cliques`` count as linked and are not compared.
    """
    documents = deduplicate_by_key(
        select_id_and_text(documents).filter("doc_id IS NOT NULL")
    )
    schema = "doc_id bigint, bytes int, fingerprint binary, buckets array<bigint>"
    sketches = write_scratch_table(
        documents.mapInArrow(partial(_compute_sketches, similarity=similarity), schema)
    )
    non_empty = sketches.filter("bytes > 0")
    aggregations = {
        "text_id": F.min("doc_id"),
        "bytes": F.max("bytes"),
        "buckets": first("buckets"),
    }
    texts = KeySummary.of(non_empty, "fingerprint", aggregations)

    candidates = _with_loads(
        write_scratch_table(_candidates(texts.table, similarity)), similarity
    )
    contents = (
        IdSet(candidates.select("text_id")).keep(documents).toDF("text_id", "text")
    )
    candidates = assign_cliques(candidates, contents, similarity)
    verified_links = _find_tile_links(candidates, contents, similarity)
    links = write_scratch_table(
        verified_links.unionByName(_count_clique_links(candidates))
    )

    clusters = texts.extended(_assign_classes(links), "text_id", "left")
    clustered_docs = clusters.join(
        non_empty.select("doc_id", "fingerprint"), "doc_id"
    ).selectExpr(
        "doc_id",
        "coalesce(class_id, text_id) AS class_id",
        "key_rows - 1 + coalesce(links, 0) AS n_links",
    )
    return clustered_docs.union(
        sketches.filter("bytes = 0").selectExpr("doc_id", "doc_id", "0L")
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compute each text's 128-bit fingerprint and band hashes. ``bytes`` is 0 if it has no words."""
    banding = similarity.banding
    for batch in split_batches(batches):
        ngrams, offsets = word_ngrams(batch["text"], similarity.ngram_words)
        fingerprints = np.column_stack(
            [reduce_lists(hashes, offsets) for hashes in (ngrams, mix64(ngrams))]
        )
        row_offsets = np.arange(len(batch) + 1)
        sizes = pc.binary_length(batch["text"]).to_numpy()
        buckets = banding.band_hashes(ngrams, offsets).ravel()
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "bytes": np.where(np.diff(offsets) > 0, sizes, 0).astype(np.int32),
                "fingerprint": binary_array(2 * row_offsets, fingerprints),
                "buckets": list_array(banding.bands * row_offsets, buckets),
            }
        )


def _candidates(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the texts that share a bucket, with their pivot in each band and their ``groups``.

    ``company`` is the total size of a text's shared buckets, which is highest for an original.
    """
    entries = texts.select("text_id", posexplode("buckets").alias("band", "bucket"))
    buckets = KeySummary.of(
        entries, "bucket", {"pivot": F.min("text_id")}, "key_rows > 1"
    )
    pivot_by_band = map_from_entries(collect_list(struct("band", "pivot"))).alias(
        "by_band"
    )
    total_bucket_size = F.sum("key_rows").alias("company")
    collisions = (
        buckets.join(entries, "text_id")
        .groupBy("text_id")
        .agg(pivot_by_band, total_bucket_size)
    )
    bands = sequence(lit(0), lit(similarity.banding.bands - 1))
    pivots = transform(bands, lambda band: coalesce(col("by_band")[band], "text_id"))
    return collisions.join(texts, "text_id").select(
        "text_id",
        col("key_rows").alias("copies"),
        "bytes",
        "company",
        pivots.alias("pivots"),
        array_distinct(map_values("by_band")).alias("groups"),
    )


def _with_loads(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Add ``load``, the fraction of a block a text occupies. Blocks shrink to avoid idle tasks."""
    block_size = min(
        similarity.block_texts,
        rows_per_shuffle_partition(candidates.sparkSession, candidates.count()),
    )
    load = greatest(col("bytes") / similarity.block_bytes, lit(1 / block_size))
    return candidates.withColumn("load", load.cast("decimal(18, 8)"))


def _with_cliques(
    candidates: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``clique``: a text's largest group, if within half the distance threshold of its centre.

    The centre is the set of n-grams found in a majority of sampled members. The choice of centre
    affects only how many comparisons are skipped, not the resulting links.
    """
    if (assignments := _find_largest_groups(candidates)) is None:
        return candidates.withColumn("clique", lit(None).cast("bigint"))
    is_sampled = pmod(xxhash64("text_id"), "key_rows") < _TEXTS_PER_CENTRE
    assignments = assignments.select(
        "text_id", col("pivot").alias("clique"), is_sampled.alias("drawn")
    )
    assignments = write_scratch_table(assignments.join(contents, "text_id"))
    centre = _compute_centre(collect_list(when(col("drawn"), col("text"))), similarity)
    with_centres = KeySummary.of(assignments, "clique", {"centre": centre}).join(
        assignments, "text_id"
    )
    clique_similarity = replace(similarity, threshold=(1 + similarity.threshold) / 2)
    return _assign_close_members(candidates, with_centres, clique_similarity)


def _with_star_clusters(
    candidates: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``clique``: the hub of a text's largest group, if the two are linked.

    Texts with the same hub always belong to one cluster, but need not be pairwise linked.
    """
    if (assignments := _find_largest_groups(candidates)) is None:
        return candidates.withColumn("clique", lit(None).cast("bigint"))
    assignments = write_scratch_table(
        assignments.selectExpr("text_id", "hub AS clique").join(contents, "text_id")
    )
    hubs = KeySummary.of(assignments, "clique", {})
    hub_texts = IdSet(hubs.table.select("clique")).keep(contents, "text_id")
    centres = hub_texts.select("text_id", _compute_centre(array("text"), similarity))
    hubs = hubs.extended(
        write_scratch_table(centres.toDF("clique", "centre")), "clique"
    )
    return _assign_close_members(
        candidates, hubs.join(assignments, "text_id"), similarity
    )


def _find_largest_groups(candidates: DataFrame) -> DataFrame | None:
    """Return each text's largest multi-block group and its ``hub``, or None if there are none."""
    members = candidates.select(
        "text_id", "load", "company", explode("groups").alias("pivot")
    )
    aggregations = {
        "blocks": F.sum("load"),
        "hub": max_by("text_id", struct("company", "text_id")),
    }
    large_groups = KeySummary.of(members, "pivot", aggregations, "blocks > 1")
    if large_groups.table.isEmpty():
        return None
    largest_first = [desc("key_rows"), "pivot"]
    return top_n_per_group(
        large_groups.join(members, "text_id"), ["text_id"], largest_first, 1
    )


def _compute_centre(samples: Column, similarity: SimilarityConfig) -> Column:
    """Return the n-grams present in more than half of each list's texts, serialized as bytes."""

    def find_majority_ngrams(texts: pa.Array) -> bytes:
        if not len(texts):
            return b""
        all_ngrams = np.concatenate(ngram_sets(texts, similarity.ngram_words))
        ngrams, doc_frequencies = np.unique(all_ngrams, return_counts=True)
        return ngrams[2 * doc_frequencies > len(texts)].tobytes()

    def compute_centres(text_lists: pa.Array) -> pa.Array:
        return pa.array(
            [find_majority_ngrams(texts.values) for texts in text_lists], pa.binary()
        )

    return arrow_udf(compute_centres, "binary")(samples)


def _assign_close_members(
    candidates: DataFrame, with_centres: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign each text its proposed ``clique`` if it is similar enough to the ``centre``."""
    filter_similar = partial(_check_centre_similarity, similarity=similarity)
    cliques = write_scratch_table(
        with_centres.mapInArrow(filter_similar, "text_id bigint, clique bigint")
    )
    return write_scratch_table(candidates.join(cliques, "text_id", "left"))


def _check_centre_similarity(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def is_similar(ngrams: np.ndarray, centre_bytes: bytes) -> bool:
        centre = np.frombuffer(centre_bytes, np.uint64)
        overlap = len(np.intersect1d(ngrams, centre, assume_unique=True))
        return overlap / (len(ngrams) + len(centre) - overlap) >= similarity.threshold

    for batch in split_batches(batches):
        sets = ngram_sets(batch["text"], similarity.ngram_words)
        mask = list(map(is_similar, sets, batch["centre"].to_pylist()))
        yield batch.select(["text_id", "clique"]).filter(mask)


def _count_clique_links(candidates: DataFrame) -> DataFrame:
    """Count each clique member's links to the other members without enumerating pairs."""
    members = candidates.filter("clique IS NOT NULL").select(
        "text_id", "clique", "copies"
    )
    cliques = KeySummary.of(
        members, "clique", {"total": F.sum("copies"), "root": F.min("text_id")}
    )
    return cliques.join(members, "text_id").selectExpr(
        "text_id", "root", "total - copies AS links"
    )


def _find_tile_links(
    candidates: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Hash-partition each group into blocks and verify all block pairs, except within its main clique."""
    members = candidates.withColumn("pivot", explode("groups")).drop("groups")
    groups = KeySummary.stored(
        _count_blocks(members).filter("outer_blocks > 0"), "pivot"
    )
    block_expr = """int(if(inner, outer_blocks + pmod(xxhash64(text_id), inner_blocks),
                             pmod(xxhash64(text_id), outer_blocks))) AS block"""
    partner_expr = (
        "explode(sequence(0, outer_blocks + if(inner, 0, inner_blocks) - 1)) AS partner"
    )
    tile_keys = "pivot", "low", "high"
    return (
        groups.join(members, "text_id")
        .withColumn("inner", expr("coalesce(clique = main, false)"))
        .join(contents, "text_id")
        .selectExpr(
            "pivot",
            "text_id",
            "copies",
            "clique",
            "pivots",
            "text",
            block_expr,
            partner_expr,
        )
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys, "block", "text_id")
        .mapInArrow(
            partial(_verify_tiles, similarity=similarity),
            "text_id long, root long, links long",
        )
    )


def _count_blocks(members: DataFrame) -> DataFrame:
    """Return each group's ``main`` clique and the block counts for texts inside and outside it."""
    clique_stats = members.groupBy("pivot", "clique").agg(
        F.sum("load").alias("load"), count("*").alias("n")
    )
    inner_load = "nvl(max(nvl2(clique, load, NULL)), 0)"
    return clique_stats.groupBy("pivot").agg(
        expr("sum(n) AS key_rows"),
        expr("max_by(clique, nvl2(clique, load, NULL)) AS main"),
        expr(f"int(ceil({inner_load})) AS inner_blocks"),
        expr(f"int(ceil(sum(load) - {inner_load})) AS outer_blocks"),
    )


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    tiles = iter_sorted_groups(batches, ["pivot", "low", "high"])
    verified_links = (_verify_tile(tile, similarity) for tile in tiles)
    return map(pa.concat_batches, batched(verified_links, _TILES_PER_BATCH))


def _verify_tile(tile: pa.RecordBatch, similarity: SimilarityConfig) -> pa.RecordBatch:
    """Return each linked text's component root in the tile and the sum of its neighbours' copies."""
    ids, copies, blocks = (
        tile[name].to_numpy() for name in ("text_id", "copies", "block")
    )
    left = slice(0, np.searchsorted(blocks, tile["low"][0].as_py(), "right"))
    right = slice(np.searchsorted(blocks, tile["high"][0].as_py()), len(ids))

    sets = ngram_sets(tile["text"], similarity.ngram_words)
    sizes = np.array([len(ngram_set) for ngram_set in sets])
    overlaps = intersection_sizes(sets, left, right)
    jaccard = overlaps / (sizes[left, None] + sizes[right] - overlaps)
    is_linked = (
        jaccard >= similarity.threshold - _ROUNDING_TOLERANCE
    ) & _select_tile_pairs(tile, left, right)

    links = np.zeros(len(ids), dtype=np.int64)
    links[left] += is_linked @ copies[right]
    links[right] += copies[left] @ is_linked
    left_idx, right_idx = np.nonzero(is_linked)
    roots = ids[find_component_roots(len(ids), left_idx, right_idx + right.start)]
    return pa.record_batch({"text_id": ids, "root": roots, "links": links}).filter(
        links > 0
    )


def _select_tile_pairs(tile: pa.RecordBatch, left: slice, right: slice) -> np.ndarray:
    """Return a mask of unique pairs that first collide in this group and do not share a clique."""
    pivots = tile["pivots"].flatten().to_numpy().reshape(len(tile), -1)
    group = tile["pivot"][0].as_py()
    rows = np.arange(len(tile))
    owned_by_group = np.zeros((len(rows[left]), len(rows[right])), dtype=bool)
    for band in pivots.T[::-1]:
        np.copyto(
            owned_by_group,
            band[left, None] == group,
            where=band[left, None] == band[right],
        )
    in_clique = tile["clique"].is_valid().to_numpy(zero_copy_only=False)
    clique = tile["clique"].fill_null(0).to_numpy()
    same_clique = (
        in_clique[left, None] & in_clique[right] & (clique[left, None] == clique[right])
    )
    return owned_by_group & ~same_clique & (rows[left, None] < rows[right])


def _assign_classes(links: DataFrame) -> DataFrame:
    """Return the ``class_id`` and total ``links`` for every text that is linked to another."""
    edges = links.filter("text_id != root").selectExpr("text_id AS src", "root AS dst")
    labels = connected_components(edges).withColumnRenamed("node", "text_id")
    class_ids = KeySummary.of(labels, "component", {"class_id": F.min("text_id")})
    link_counts = links.groupBy("text_id").agg(F.sum("links").alias("links"))
    return (
        class_ids.join(labels, "text_id")
        .select("text_id", "class_id")
        .join(link_counts, "text_id")
    )
