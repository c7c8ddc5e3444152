"""Near-duplicate detection using weighted MinHash over TF-IDF shingles, LSH banding and exact verification.

1. Remove exact duplicates, so each distinct text is processed once.
2. Bucket texts whose signatures match in a band. Each bucket's most central text becomes its pivot.
3. Compare each pivot with the members of its buckets, which resolves most of a near-duplicate cluster
   in linear time.
4. Apply an exact prefix filter to unresolved members before shuffling any vectors again. The remaining candidates get
   new pivots, and only those that also fail to match these are compared with all other members, tile by tile. Any two
   similar texts that share a bucket therefore end up in one class, without capping buckets or expanding them into pairs.
5. Compute duplicate classes as the connected components of the verified links.

The plan does not depend on input size. Texts are shuffled twice: for exact deduplication and to fetch the candidates.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from gaugewatch.frames import materialise
from gaugewatch.functions.sql import (
    CUMULATIVE_FRAME,
    double,
    named_columns,
    over,
    with_columns,
)
from gaugewatch.llm import weighted_minhash as minhash
from gaugewatch.llm.arrays import (
    flatten_bytes,
    array_from_bytes,
    slice_by_bytes,
    split_batches,
)
from gaugewatch.llm.components import connected_components
from gaugewatch.llm.counting import count_buckets
from gaugewatch.llm.expressions import TEXT
from gaugewatch.operators.joins import broadcast_or_salted_join, with_group_totals
from gaugewatch.operators.ordering import top_per_group
from gaugewatch.schema import DEFAULT_SEED
from gaugewatch.session import SHUFFLE_CLEANUP_CONF, lent_settings, get_checkpoint_dir
from gaugewatch.sources.folders import ManagedDirectory

_DIGEST = "unhex(md5(coalesce(text, '')))"
_LINK = "pivot bigint, a bigint, b bigint, similarity double"
_POSTING = "doc_id bigint, label bigint, total double, shingle bigint, weight float"
_ROUNDING = 1e-6

# Per-row overhead counted towards the block size on top of the shingles, to limit the rows in a tile of short texts.
_ROW_BYTES = 4096


@dataclass(frozen=True)
class Settings:
    """Near-duplicate detection settings. With the defaults, a pair at the threshold shares a band with probability 0.998.

    ``smoothing`` is the fraction of the corpus size added to every document frequency. Boilerplate found in 10% of
    the corpus gets half the weight of a rare shingle. A near-duplicate cluster that is large relative to that fraction
    also down-weights its own shingles, so its members must be more similar to be linked. Each side of a tile holds
    about ``block_bytes`` of shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 20
    band_samples: int = 6
    smoothing: float = 0.01
    block_bytes: int = 512 << 10
    seed: int = DEFAULT_SEED


class NearDuplicates(NamedTuple):
    """Exact-duplicate groups and the near-duplicate links between them.

    ``members`` has ``doc_id, digest, n_copies, representative`` for every row; the representative is the smallest id
    with the same text. ``links`` has enough ``a, b, similarity`` edges between representatives to connect every class.
    """

    members: DataFrame
    links: DataFrame


def _group_exact_duplicates(docs: DataFrame) -> DataFrame:
    digests = materialise(
        docs.select(*named_columns(doc_id="bigint(doc_id)", digest=_DIGEST))
    )
    aggs = {"representative": ("min", "doc_id"), "n_copies": ("sum", "1")}
    return materialise(with_group_totals(digests, "digest", "doc_id", **aggs))


@contextmanager
def _stage_distinct_texts(docs: DataFrame) -> Iterator[DataFrame]:
    """Yield the representatives' ``doc_id, text``, staged as Parquet in the checkpoint directory and removed on exit."""
    spark = docs.sparkSession
    by_text = docs.filter("doc_id IS NOT NULL").groupBy(
        *named_columns(text="coalesce(text, '')")
    )
    texts = by_text.agg(*named_columns(doc_id="min(bigint(doc_id))")).select(
        "doc_id", *named_columns(text=TEXT)
    )
    staging_dir = ManagedDirectory(
        spark,
        get_checkpoint_dir(spark),
        texts.write.option("compression", "zstd").parquet,
    )
    try:
        yield spark.read.schema(texts.schema).parquet(staging_dir.path)
    finally:
        staging_dir.remove()


def _compute_idf(texts: DataFrame, settings: Settings) -> np.ndarray:
    def get_frequency_buckets(batch: pa.RecordBatch) -> np.ndarray:
        shingles = minhash.count_shingles(
            batch["text"], settings.shingle_words
        ).shingles
        # An extra bucket after the shingle buckets holds the document count.
        return np.append(
            minhash.frequency_buckets(shingles),
            np.full(len(batch), minhash.FREQUENCY_BUCKETS),
        )

    counts = count_buckets(
        texts.select("text"), get_frequency_buckets, minhash.FREQUENCY_BUCKETS + 1
    )
    return minhash.compute_idf(counts[:-1], counts[-1], settings.smoothing)


def _assign_lsh_buckets(
    texts: DataFrame, idf: Broadcast, settings: Settings
) -> DataFrame:
    """Return ``doc_id, bucket``, with one row per document and band."""

    def hash_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = minhash.WeightedMinHashSampler(
            settings.n_bands * settings.band_samples, settings.seed
        )
        for batch in split_batches(batches):
            signatures = sampler.sample(
                minhash.compute_tf_idf(batch["text"], settings.shingle_words, idf.value)
            )
            band_keys = minhash.compute_band_keys(signatures, settings.n_bands)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * settings.n_bands
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "buckets": pa.ListArray.from_arrays(offsets, band_keys.ravel()),
                }
            )

    bucketed = materialise(
        texts.mapInArrow(hash_bands, "doc_id bigint, buckets array<bigint>")
    )
    return bucketed.selectExpr("doc_id", "explode(buckets) AS bucket")


def _find_candidate_pairs(buckets: DataFrame) -> DataFrame:
    """Return ``pivot, doc_id``, pairing each bucket's pivot with its other members.

    The pivot is the member with the largest total bucket size, so most buckets of a cluster choose the same one.
    """
    collisions = with_group_totals(
        buckets, "bucket", "doc_id", only="size > 1", size=("sum", "1")
    )
    ranked = materialise(
        with_columns(collisions, {"remoteness": f"-sum(size) {over(['doc_id'])}"})
    )
    with_pivots = with_group_totals(
        ranked, "bucket", "doc_id", first=("min", "struct(remoteness, doc_id)")
    )
    return (
        with_pivots.selectExpr("first.doc_id AS pivot", "doc_id")
        .filter("pivot != doc_id")
        .distinct()
    )


def _build_shingle_vectors(
    texts: DataFrame, ids: DataFrame, idf: Broadcast, settings: Settings
) -> DataFrame:
    """Compute and materialise ``doc_id, shingles, weights`` for the documents in ``ids``."""

    def vectorise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, weights, offsets = minhash.compute_tf_idf(
                batch["text"], settings.shingle_words, idf.value
            )
            packed = [
                array_from_bytes(values, offsets * values.itemsize, pa.binary())
                for values in (shingles, weights)
            ]
            yield pa.record_batch(
                [batch["doc_id"], *packed], ["doc_id", "shingles", "weights"]
            )

    candidate_texts = texts.join(ids.select("doc_id").distinct(), "doc_id", "left_semi")
    return materialise(
        candidate_texts.mapInArrow(
            vectorise, "doc_id bigint, shingles binary, weights binary"
        )
    )


def _find_spanning_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare a tile's probes with all its rows, keeping only links that connect separate components."""
    tile = tile.sort_by([("is_probe", "descending"), ("doc_id", "ascending")])
    (shingles, offsets), (weights, _) = (
        flatten_bytes(tile[name].combine_chunks()) for name in ("shingles", "weights")
    )
    vectors = minhash.SparseVectors(
        shingles.view(np.uint64), weights.view(np.float32), offsets // 8
    )
    ids, links = tile["doc_id"].to_numpy(), []
    component = ids.copy()
    for probe, similarity in enumerate(
        minhash.compute_weighted_jaccard(
            vectors, int(tile["is_probe"].to_numpy().sum())
        )
    ):
        matches = np.flatnonzero(
            (similarity >= threshold) & (component != component[probe])
        )
        merged, first_indices = np.unique(component[matches], return_index=True)
        component[np.isin(component, merged)] = component[probe]
        links.append(
            (
                np.full(len(merged), ids[probe]),
                ids[matches[first_indices]],
                similarity[matches[first_indices]],
            )
        )
    a, b, similarity = map(np.concatenate, zip((ids[:0], ids[:0], np.empty(0)), *links))
    return pa.table(
        {
            "pivot": np.full(len(a), tile["pivot"][0].as_py()),
            "a": a,
            "b": b,
            "similarity": similarity,
        }
    )


def _compare(places: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Find the links in each tile. ``places`` holds the tile assignments as ``pivot, doc_id, is_probe, tiles``."""

    def find_links(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, threshold)

    tiled_vectors = places.join(vectors, "doc_id").selectExpr(
        "* EXCEPT (tiles)", "explode(tiles) AS tile"
    )
    return materialise(
        tiled_vectors.groupBy("pivot", "tile").applyInArrow(find_links, _LINK)
    )


def _block_count(total: str, settings: Settings) -> str:
    return f"greatest(ceil({total} / {settings.block_bytes}), 1)"


def _link_to_pivots(
    neighbours: DataFrame, vectors: DataFrame, settings: Settings
) -> DataFrame:
    n_blocks = _block_count("all_bytes", settings)
    members = neighbours.select(
        "pivot",
        "doc_id",
        *named_columns(
            is_probe="false", tiles=f"array(pmod(xxhash64(doc_id), {n_blocks}))"
        ),
    )
    pivots = neighbours.select("pivot", "all_bytes").distinct()
    probes = pivots.select(
        "pivot",
        *named_columns(
            doc_id="pivot", is_probe="true", tiles=f"sequence(0L, {n_blocks} - 1)"
        ),
    )
    return _compare(members.unionByName(probes), vectors, settings.threshold)


def _link_unmatched_members(
    neighbours: DataFrame,
    pivot_links: DataFrame,
    vectors: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compare each pivot's unlinked members with all its members, using one tile per pair of blocks."""
    linked = pivot_links.selectExpr(
        "pivot", "b AS doc_id", "true AS is_linked"
    ).distinct()
    flagged = neighbours.join(linked, ["pivot", "doc_id"], "left")
    aggs = {"stray_bytes": ("sum", "if(is_linked, NULL, n_bytes)"), "n": ("sum", "1")}
    unresolved = with_group_totals(
        flagged, "pivot", "doc_id", only="stray_bytes > 0 AND n > 1", **aggs
    )
    n_rows = _block_count("stray_bytes", settings)
    n_columns = _block_count("all_bytes", settings)
    row = f"pmod(xxhash64(doc_id), {n_rows})"
    column = f"pmod(xxhash64(doc_id), {n_columns})"
    probe_tiles = (
        f"transform(sequence(0L, {n_columns} - 1), c -> {row} * {n_columns} + c)"
    )
    member_tiles = (
        f"transform(sequence(0L, {n_rows} - 1), r -> r * {n_columns} + {column})"
    )
    roles = (
        f"struct(true AS is_probe, if(is_linked, array(), {probe_tiles}) AS tiles), "
        f"struct(false AS is_probe, if(is_linked, {member_tiles}, array_except({member_tiles}, {probe_tiles})) AS tiles)"
    )
    assignments = unresolved.selectExpr(
        "pivot", "doc_id", f"inline(array({roles}))"
    ).filter("size(tiles) > 0")
    return _compare(assignments, vectors, settings.threshold)


def _with_member_sizes(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add each member's size within a block (``n_bytes``) and the total for its pivot (``all_bytes``)."""
    sized = pairs.join(
        vectors.selectExpr("doc_id", f"length(shingles) + {_ROW_BYTES} AS n_bytes"),
        "doc_id",
    )
    return materialise(
        with_group_totals(sized, "pivot", "doc_id", all_bytes=("sum", "n_bytes"))
    )


def _find_unresolved_members(
    neighbours: DataFrame, pivot_links: DataFrame
) -> DataFrame:
    """Return ``doc_id, label`` for members of pivot groups with several labels. Texts sharing a label are connected."""
    labels = pivot_links.groupBy(*named_columns(doc_id="b")).agg(
        *named_columns(label="min(a)")
    )
    labelled = with_columns(
        neighbours.join(labels, "doc_id", "left"), {"label": "coalesce(label, doc_id)"}
    )
    unresolved = with_group_totals(
        labelled,
        "pivot",
        "doc_id",
        "low < high",
        low=("min", "label"),
        high=("max", "label"),
    )
    return unresolved.select("doc_id", "label").distinct()


def _build_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (
        input_batch[rows]
        for input_batch in batches
        for rows in slice_by_bytes(input_batch["shingles"])
    ):
        (shingles, offsets), weights = flatten_bytes(batch["shingles"]), flatten_bytes(
            batch["weights"]
        )[0].view(np.float32)
        totals = np.add.reduceat(weights, offsets[:-1] // 8, dtype=np.float64)
        doc_indices = np.repeat(np.arange(len(batch)), np.diff(offsets) // 8)
        doc_columns = {
            name: batch[name].take(doc_indices) for name in ("doc_id", "label")
        }
        yield pa.record_batch(
            doc_columns
            | {
                "total": totals[doc_indices],
                "shingle": shingles.view(np.int64),
                "weight": weights,
            }
        )


def _prefix_filter_candidates(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return ``pivot, doc_id, is_known`` such that any two similar texts with different labels share a pivot.

    With shingles ordered rarest first, the overlap of two texts is at most each one's suffix weight from their first
    common shingle (Xiao et al., 2008). This gives ``room``, an upper bound on the total weight of a match at that
    shingle. A shingle's pivot is the text with the largest bound. Its members are the texts whose bound covers the
    smallest total weight and whose own total weight is within the pivot's bound.
    """
    postings = vectors.mapInArrow(_build_postings, _POSTING)
    label_aggs = {"low": ("min", "label"), "high": ("max", "label")}
    shared = with_group_totals(
        postings, "shingle", "doc_id", "low < high", n=("sum", "1"), **label_aggs
    ).drop(*label_aggs)
    suffix_weight = (
        f"sum(weight) {over(['doc_id'], ['n DESC', 'shingle'], CUMULATIVE_FRAME)}"
    )
    with_bounds = with_columns(
        shared,
        {
            "room": f"{suffix_weight} * {double((1 + threshold) / threshold + _ROUNDING)} - total"
        },
    )
    prefixes = materialise(
        with_bounds.filter(f"room >= {double(threshold)} * total").drop("n", "weight")
    )
    bound_aggs = {
        "lightest": ("min", "total"),
        "first": ("max", "struct(room, doc_id, label)"),
    }
    has_candidates = "low < high AND first.room >= lightest"
    candidates = with_group_totals(
        prefixes, "shingle", "doc_id", has_candidates, **label_aggs, **bound_aggs
    )
    members = candidates.filter(
        "room >= lightest AND first.room >= total AND first.doc_id != doc_id"
    )
    return members.select(
        *named_columns(pivot="first.doc_id"),
        "doc_id",
        *named_columns(is_known="label = first.label"),
    ).distinct()


def _find_remaining_links(
    unresolved: DataFrame, vectors: DataFrame, settings: Settings
) -> DataFrame:
    vectors = materialise(vectors.join(unresolved, "doc_id"))
    members = _with_member_sizes(
        materialise(_prefix_filter_candidates(vectors, settings.threshold)), vectors
    )
    pivot_links = _link_to_pivots(members.filter("NOT is_known"), vectors, settings)
    linked = pivot_links.select("pivot", "b").union(
        members.filter("is_known").select("pivot", "doc_id")
    )
    return pivot_links.unionByName(
        _link_unmatched_members(members, linked, vectors, settings)
    )


def find_near_duplicates(
    docs: DataFrame, settings: Settings = Settings()
) -> NearDuplicates:
    """Link texts whose weighted Jaccard similarity is at least the threshold.

    Shingles are lowercase word n-grams, with frequencies counted over all distinct texts. A text shorter than a
    shingle forms a single shingle. Null text is treated as empty, and all texts without words match each other.
    Different texts with the same id count as one document. A row with a null id is grouped with an exact duplicate
    that has an id, if any, and is otherwise unlinked. Other columns are ignored. Empty input returns no members or links.
    """
    with lent_settings(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        with _stage_distinct_texts(docs) as texts:
            idf = docs.sparkSession.sparkContext.broadcast(
                _compute_idf(texts, settings)
            )
            pairs = materialise(
                _find_candidate_pairs(_assign_lsh_buckets(texts, idf, settings))
            )
            vectors = _build_shingle_vectors(
                texts,
                pairs.selectExpr("explode(array(pivot, doc_id)) AS doc_id"),
                idf,
                settings,
            )
        pivot_links = _link_to_pivots(
            _with_member_sizes(pairs, vectors), vectors, settings
        )
        links = pivot_links.unionByName(
            _find_remaining_links(
                _find_unresolved_members(pairs, pivot_links), vectors, settings
            )
        )
        return NearDuplicates(_group_exact_duplicates(docs), links.drop("pivot"))


def _assign_class_ids(found: NearDuplicates) -> DataFrame:
    roots = connected_components(found.links).withColumnRenamed(
        "node", "representative"
    )
    with_roots = broadcast_or_salted_join(
        found.members, roots, "representative", "doc_id"
    )
    return with_columns(with_roots, {"class_id": "coalesce(root, representative)"})


def duplicate_classes(found: NearDuplicates) -> DataFrame:
    """Return ``doc_id, class_id, keep`` for every row. The smallest id in a class is its ``class_id`` and is kept."""
    return _assign_class_ids(found).select(
        "doc_id", "class_id", *named_columns(keep="doc_id <=> class_id")
    )


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Keep the row with the smallest id in each duplicate class, with its columns unchanged.

    Identical rows are deduplicated. Texts that only have null ids are not compared, and one row is kept for each.
    """
    classified = _assign_class_ids(find_near_duplicates(docs, settings))
    # Using one non-null key for both deduplication and the join avoids reshuffling the texts between them.
    key_template = "concat_ws(':', bigint(doc_id), hex({}))"
    rows = docs.select(
        *named_columns(key=key_template.format(_DIGEST), document="struct(*)")
    )
    deduplicated = top_per_group(
        with_columns(rows, {"tie": "xxhash64(to_json(document))"}), ["key"], ["tie"], 1
    )
    keys_to_keep = classified.filter("doc_id <=> class_id").select(
        *named_columns(key=key_template.format("digest"))
    )
    return deduplicated.join(keys_to_keep, "key", "left_semi").select("document.*")
