"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008), using only DataFrame operations.

A signature is a stop word (the anchor) plus the chain of content words that follows it. Anchors are frequent in prose
and rare in menus and lists, so a text's signature set represents its prose content.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from gaugewatch.frames import materialise
from gaugewatch.functions.sql import (
    with_columns_no_pushdown,
    double,
    ident,
    named_columns,
    over,
    text,
    with_columns,
)
from gaugewatch.llm.components import connected_components
from gaugewatch.llm.successors import with_successors
from gaugewatch.operators.joins import broadcast_or_salted_join, with_group_totals
from gaugewatch.session import SHUFFLE_CLEANUP_CONF, lent_settings

# The most common articles, prepositions, conjunctions and auxiliaries in English, German, French and Spanish.
ANCHORS = tuple("""
    a an and are as at be by for from had has have in is it of on or that the this to was were with
    auf das dem den der des die ein eine für im ist mit nicht und von zu
    au avec dans de du en est et la le les par pour que qui sur un une
    con del el es las los para por se una y
    """.split())

CHAIN_LENGTH = 3
SPOT_DISTANCE = 1
THRESHOLD = 0.8

# Approximate number of sets on each side of a tile when self-joining on a signature.
BLOCK_SETS = 256

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_EPSILON = 1e-9


class Matches(NamedTuple):
    """``members`` maps each ``doc_id`` to its ``representative``, the smallest id with the same signature set.

    ``pairs`` holds the matching representatives as ``a, b, likeness``, with ``a < b``.
    """

    members: DataFrame
    pairs: DataFrame


def with_signatures(
    docs: DataFrame,
    text_col: str = "text",
    name: str = "signatures",
    anchors: Sequence[str] = ANCHORS,
    chain_length: int = CHAIN_LENGTH,
    distance: int = SPOT_DISTANCE,
) -> DataFrame:
    """Add or replace column ``name`` with the sorted, distinct signature hashes of the full text, without a shuffle.

    Words are lowercased runs of letters and digits. A chain takes every ``distance``-th content word and is
    truncated at the end of the text. The set is never empty: if no anchor precedes a content word, a chain starts
    at every content word, and a text with no content words is hashed whole. Null text is treated as empty.
    Duplicate rows and other columns are preserved.
    """
    is_anchor = f"word IN ({', '.join(map(text, anchors))})"
    text_expr = f"coalesce({ident(text_col)}, '')"
    # Add temporary columns alongside the existing ones to preserve partitioning. The long prefix avoids name collisions.
    temp_prefix = "_" * max(map(len, docs.columns))
    words_col, content_col, anchor_pos_col, result_col = (
        temp_prefix + suffix for suffix in ("words", "content", "spots", "found")
    )

    def build_chain_expr(start: str) -> str:
        return ", ".join(
            f"get({content_col}, {start} + {step * distance - 1})"
            for step in range(1, chain_length + 1)
        )

    word_exprs = {
        content_col: f"filter({words_col}, word -> NOT {is_anchor})",
        anchor_pos_col: f"array_compact(transform({words_col}, (word, i) -> if({is_anchor}, i, NULL)))",
    }
    # For an anchor at word index i with j anchors before it, the next content word has index i - j.
    valid_anchors = f"filter({anchor_pos_col}, (i, j) -> i - j < size({content_col}))"
    hashes = f"""CASE WHEN size({content_col}) = 0 THEN array(xxhash64(0, {text_expr}))
        WHEN get({anchor_pos_col}, 0) < size({content_col})
            THEN transform({valid_anchors}, (i, j) -> xxhash64({words_col}[i], {build_chain_expr("i - j")}))
        ELSE transform({content_col}, (word, i) -> xxhash64(word, {build_chain_expr("i + 1")})) END"""
    words_df = with_columns_no_pushdown(
        docs,
        {
            words_col: f"regexp_extract_all(lower({text_expr}), {text(_WORD_PATTERN)}, 0)"
        },
    )
    signatures_df = with_columns_no_pushdown(
        with_columns_no_pushdown(words_df, word_exprs),
        {result_col: f"sort_array(array_distinct({hashes}))"},
        [words_col, *word_exprs],
    )
    return with_columns(signatures_df, {name: result_col}).drop(result_col)


def fingerprint(signatures: str) -> str:
    """Return a SQL expression that formats a signature set as space-separated hexadecimal values."""
    return f"array_join(transform({signatures}, signature -> hex(signature)), ' ')"


def length_partition(size: str, threshold: float = THRESHOLD) -> str:
    """Return SQL for a set's length partition. Sets with similarity >= ``threshold`` are at most one partition apart."""
    return f"floor(ln({size}) / {double(_EPSILON - math.log(threshold))})"


def likeness(a: str, b: str, threshold: float = 0.0) -> str:
    """Return SQL for Jaccard similarity. Yields null, skipping the intersection, if set sizes rule out ``threshold``."""
    jaccard = f"transform(array(size(array_intersect({a}, {b}))), n -> n / (size({a}) + size({b}) - n))[0]"
    if not threshold:
        return jaccard
    partition_filter = f"abs({length_partition(f'size({a})', threshold)} - {length_partition(f'size({b})', threshold)}) <= 1"
    return f"if({partition_filter} AND {_length_filter_expr(f'size({a})', f'size({b})', threshold)}, {jaccard}, NULL)"


def compare_signatures(
    signatures_df: DataFrame,
    base_col: str,
    other_cols: Sequence[str],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Compare the signature set in ``base_col`` with each of ``other_cols``, row by row.

    Adds the base set's ``length_partition`` and, for each other column, ``matches_<name>`` (from the length-pruned
    comparison) and ``near_<name>`` (Jaccard similarity). Pruned pairs are intersected only to compute ``near_<name>``.
    """
    pruned_df = with_columns_no_pushdown(
        signatures_df,
        {f"pruned_{name}": likeness(base_col, name, threshold) for name in other_cols},
    )
    new_columns = {"length_partition": length_partition(f"size({base_col})", threshold)}
    for name in other_cols:
        new_columns[f"near_{name}"] = (
            f"coalesce(pruned_{name}, {likeness(base_col, name)})"
        )
        new_columns[f"matches_{name}"] = (
            f"(pruned_{name} >= {double(threshold)}) IS TRUE"
        )
    return with_columns(pruned_df, new_columns).drop(
        *(f"pruned_{name}" for name in other_cols)
    )


def with_successor_signatures(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and its signatures (``own``), plus the next document's as ``next_text`` and ``next``.

    Intended for sequences such as revisions, where a document may duplicate the previous one. Documents are ordered
    by id, then text, and the last wraps around to the first. Null text is treated as empty and rows with a null id
    are dropped. Other columns are ignored, and empty input returns no rows.
    """
    return with_successors(
        docs,
        {"next_text": "text", "next": "own"},
        lambda df: with_signatures(df, name="own"),
    )


def compare_versions(paired_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Compare each document from ``with_successor_signatures`` with its successor and with its ``edited_text``.

    Adds ``fingerprint``, ``edited_fingerprint`` and the ``compare_signatures`` columns for ``edited`` and ``next``.
    """
    signatures_df = with_signatures(paired_df, "edited_text", "edited")
    fingerprints = {
        "fingerprint": fingerprint("own"),
        "edited_fingerprint": fingerprint("edited"),
    }
    return with_columns(
        compare_signatures(signatures_df, "own", ["edited", "next"], threshold),
        fingerprints,
    )


def _length_filter_expr(size_a: str, size_b: str, threshold: float) -> str:
    return f"least({size_a}, {size_b}) / greatest({size_a}, {size_b}) >= {double(threshold)}"


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Index enough of each set's rarest signatures that any match must share one. Skip signatures unique to one set."""
    postings = sets.selectExpr(
        "id", "size(signatures) AS size", "explode(signatures) AS signature"
    )
    counts = (
        postings.groupBy("signature")
        .agg(*named_columns(n_sets="count(*)"))
        .filter("n_sets > 1")
    )
    # Materialise the counts so both join sides are plain shuffles, which lets Spark split skewed signatures.
    shared_postings = postings.join(materialise(counts), "signature")
    frequency_rank = f"row_number() {over(['id'], ['n_sets DESC', 'signature'])}"
    prefixes = with_columns(shared_postings, {"place": frequency_rank}).filter(
        f"place >= {double(threshold - _EPSILON)} * size"
    )
    return prefixes.select(
        "id",
        "size",
        "signature",
        "place",
        *named_columns(part=length_partition("size", threshold)),
    )


def _tile_for_self_join(
    prefixes: DataFrame, block_sets: int
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a self-join on ``signature, tile``, with one tile per pair of blocks of a signature's sets."""
    counted_df = materialise(
        with_group_totals(prefixes, "signature", "id", only="n > 1", n=("sum", "1"))
    )
    n_blocks = f"ceil(n / {int(block_sets)})"
    block_id = f"pmod(xxhash64(id), {n_blocks})"
    replicated_df = counted_df.selectExpr(
        "*", f"explode(sequence(0L, {n_blocks} - 1)) AS other"
    )
    tiles = f"{block_id} * {n_blocks} + other", f"other * {n_blocks} + {block_id}"
    return tuple(
        replicated_df.select(
            "id", "size", "signature", "part", *named_columns(tile=tile)
        )
        for tile in tiles
    )


def _deduplicate_sets(
    signatures_df: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate signature sets. Return ``doc_id, representative`` per id and ``id, signatures`` per representative."""
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    digest = "unhex(md5(to_json(signatures)))"
    hashed_df = materialise(
        signatures_df.filter("doc_id IS NOT NULL").select(
            "doc_id", "signatures", *named_columns(digest=digest)
        )
    )
    sets = (
        hashed_df.groupBy("digest")
        .agg(*named_columns(id="min(doc_id)", signatures="first(signatures)"))
        .drop("digest")
    )
    members = with_group_totals(
        hashed_df.drop("signatures"),
        "digest",
        "doc_id",
        representative=("min", "doc_id"),
    )
    return materialise(
        members.select("doc_id", "representative").distinct()
    ), materialise(sets)


def _verify_pairs(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the candidate pairs ``a, b`` that meet the threshold, with their Jaccard similarity as ``likeness``."""
    for side in "ba":
        pairs = pairs.join(
            sets.selectExpr(f"id AS {side}", f"signatures AS {side}_set"), side
        )
    scored_pairs = with_columns_no_pushdown(
        pairs, {"likeness": likeness("a_set", "b_set", threshold)}
    )
    return scored_pairs.filter(f"likeness >= {double(threshold)}").select(
        "a", "b", "likeness"
    )


def match_signatures(
    signatures_df: DataFrame, threshold: float = THRESHOLD, block_sets: int = BLOCK_SETS
) -> Matches:
    """Find all pairs of distinct signature sets with Jaccard similarity >= ``threshold``, with no false negatives.

    ``signatures_df`` must have ``doc_id, signatures``. Identical sets are deduplicated first. Candidates must be in
    the same or adjacent length partitions and share one of their rarest signatures, so boilerplate generates none.
    A cluster of near-duplicates yields a quadratic number of pairs, but the work is spread over bounded-size tiles.
    Rows with a null id are dropped and duplicate rows count once. Empty input returns no members and no pairs.
    """
    members, sets = _deduplicate_sets(signatures_df, threshold)
    probe_side, index_side = _tile_for_self_join(
        materialise(_build_prefix_index(sets, threshold)), block_sets
    )
    adjacent_partitions = "explode(array(part - 1, part, part + 1)) AS part"
    probes = probe_side.selectExpr(
        "id AS a", "size AS a_size", "signature", "tile", adjacent_partitions
    )
    joined_df = probes.join(index_side, ["signature", "tile", "part"])
    pairs = (
        joined_df.filter(
            f"a < id AND {_length_filter_expr('a_size', 'size', threshold)}"
        )
        .selectExpr("a", "id AS b")
        .distinct()
    )
    return Matches(members, _verify_pairs(pairs, sets, threshold))


def _build_candidate_groups(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Group the sets that share a signature within two adjacent length partitions.

    Returns ``meeting, pivot, id, size, room``, where ``meeting`` is the group key. ``room`` is the maximum size of a
    matching set, assuming this is the rarest signature the two share. Sets that are not size-compatible with any
    group member are dropped. The pivot is the set with the largest ``room``.
    """
    max_match_size = (
        f"place * {double((1 + threshold) / threshold + _EPSILON)} - size AS room"
    )
    group_key = "explode(array(xxhash64(signature, part), xxhash64(signature, part + 1))) AS meeting"
    aggregations = {
        "n": ("sum", "1"),
        "smallest": ("min", "size"),
        "first": ("max", "struct(room, id)"),
    }
    group_members = prefixes.selectExpr("id", "size", max_match_size, group_key)
    members_with_stats = with_group_totals(
        group_members,
        "meeting",
        "id",
        "n > 1 AND first.room >= smallest",
        **aggregations,
    )
    candidates = members_with_stats.filter("room >= smallest AND first.room >= size")
    return candidates.selectExpr("meeting", "first.id AS pivot", "id", "size", "room")


def _find_unconnected_pairs(
    groups: DataFrame, roots: DataFrame, block_sets: int
) -> DataFrame:
    """Return the size-compatible pairs in each candidate group that are not yet in the same component.

    Sets outside the pivot's component are replicated to every block of the group, so no task holds a whole large group.
    """
    for column in ("pivot", "id"):
        components = roots.selectExpr(f"node AS {column}", f"root AS {column}_root")
        groups = groups.join(components, column, "left")
    component_cols = named_columns(
        root="coalesce(id_root, id)",
        is_stray="coalesce(id_root, id) != coalesce(pivot_root, pivot)",
    )
    labelled_df = materialise(
        groups.select("meeting", "id", "size", "room", *component_cols)
    )
    unresolved_df = with_group_totals(
        labelled_df,
        "meeting",
        "id",
        "has_stray",
        n=("sum", "1"),
        has_stray=("max", "is_stray"),
    )
    n_blocks = f"ceil(n / {int(block_sets)})"
    unconnected_df = unresolved_df.filter("is_stray").selectExpr(
        "meeting", "struct(*) a", f"explode(sequence(1L, {n_blocks})) block"
    )
    salted_df = unresolved_df.selectExpr(
        "meeting", "struct(*) AS b", f"pmod(xxhash64(id), {n_blocks}) + 1 AS block"
    )
    pairs = unconnected_df.join(salted_df, ["meeting", "block"]).filter(
        "a.root != b.root AND a.room >= b.size AND b.room >= a.size"
    )
    return pairs.selectExpr(
        "least(a.id, b.id) AS a", "greatest(a.id, b.id) AS b"
    ).distinct()


def find_signature_components(
    signatures_df: DataFrame, threshold: float = THRESHOLD, block_sets: int = BLOCK_SETS
) -> DataFrame:
    """Return ``doc_id, class_id``, where ``class_id`` is the smallest id in the document's connected component.

    Computes the exact components of ``match_signatures`` without enumerating its pairs. Each candidate is first
    compared with its group's pivot, which connects a cluster of near-duplicates in linear time. Only sets that
    remain unconnected are compared pairwise. Rows with a null id are dropped, duplicate rows count once, and empty
    input returns no rows.
    """
    with lent_settings(signatures_df.sparkSession, SHUFFLE_CLEANUP_CONF):
        members, sets = _deduplicate_sets(signatures_df, threshold)
        groups = materialise(
            _build_candidate_groups(
                materialise(_build_prefix_index(sets, threshold)), threshold
            )
        )
        pivot_pairs = materialise(
            groups.filter("pivot != id").selectExpr("pivot AS a", "id AS b").distinct()
        )
        sets = materialise(
            sets.join(
                pivot_pairs.selectExpr("explode(array(a, b)) AS id").distinct(), "id"
            )
        )
        pivot_matches = materialise(_verify_pairs(pivot_pairs, sets, threshold))
        roots = connected_components(pivot_matches)
        remaining_matches = _verify_pairs(
            materialise(_find_unconnected_pairs(groups, roots, block_sets)),
            sets,
            threshold,
        )
        roots = connected_components(
            roots.union(remaining_matches.drop("likeness")), "node", "root"
        )
    members_with_roots = broadcast_or_salted_join(
        members,
        roots.withColumnRenamed("node", "representative"),
        "representative",
        "doc_id",
    )
    return members_with_roots.select(
        "doc_id", *named_columns(class_id="coalesce(root, representative)")
    )
