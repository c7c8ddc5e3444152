"""Mix sources to target weights by capped water-filling, using only DataFrame operations.

A word budget is allocated across sources by weight, with no source repeated more than ``max_epochs`` times. Each
document is included once per full epoch of its source. For the fractional epoch, documents are sampled in a seeded
random order until the target is reached, with an error of at most half a document.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from gaugewatch.frames import materialise
from gaugewatch.functions.draws import uniform
from gaugewatch.functions.sql import double, doubles, named_columns, over, with_columns
from gaugewatch.llm.expressions import word_count
from gaugewatch.operators.joins import (
    BROADCAST_BYTES,
    null_safe_join,
    broadcast_or_salted_join,
)
from gaugewatch.operators.ordering import with_global_row_number
from gaugewatch.schema import DEFAULT_SEED
from gaugewatch.session import parallelism

BUDGET = 1.5
MAX_EPOCHS = 2.0

# Minimum number of range buckets for a source's random draws. Only the bucket containing the cutoff is sorted.
_MIN_DRAW_RANGES = 256


class MixPlan(NamedTuple):
    """Sampling plan for a mix. ``sources`` has columns ``source, source_size, weight, target, epochs, last_draw``."""

    sizes: DataFrame
    sources: DataFrame
    seed: int


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin to sources sorted by code point, nulls last."""
    ranked = with_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    return ranked.select(
        "source",
        *named_columns(
            weight=f"get({doubles(cycle)}, int((place - 1) % {len(cycle)}))"
        ),
    )


def allocate_targets(
    sources: DataFrame, budget: float = BUDGET, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Add ``target``, a weighted share of ``budget`` times the total size, capped at ``max_epochs * source_size``.

    Each iteration clamps the sources that exceed their cap and redistributes the remaining budget, until no more
    are clamped. An iteration is a single aggregation, so sources are never collected to the driver. If the budget
    exceeds the combined caps, every source with a positive ``weight`` gets its cap.
    """
    cap = f"({double(max_epochs)} * source_size)"
    water_level = 0.0
    n_clamped = -1
    while True:
        is_clamped = f"weight > 0 AND {double(water_level)} * weight > {cap}"
        totals = sources.agg(
            *named_columns(
                n=f"count_if({is_clamped})",
                rest=f"{double(budget)} * sum(source_size) - sum(if({is_clamped}, {cap}, 0D))",
                weight=f"sum(if({is_clamped}, 0D, weight))",
            )
        ).first()
        if totals.n <= n_clamped or not totals.weight:
            return with_columns(
                sources, {"target": f"least({cap}, {double(water_level)} * weight)"}
            )
        water_level = max(water_level, totals.rest / totals.weight)
        n_clamped = totals.n


def _compute_sampling_cutoffs(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each source's inclusive draw cutoff for sampling its fractional epoch."""
    n_buckets = max(_MIN_DRAW_RANGES, parallelism(sizes.sparkSession))
    bucketed = with_columns(sizes, {"stretch": f"floor(draw * {n_buckets})"})
    bucket_totals = bucketed.groupBy("source", "stretch").agg(
        *named_columns(words="sum(size)")
    )
    quotas = sources.select(
        "source", *named_columns(wanted="target - epochs * source_size")
    )
    remaining = {
        "missing": f"wanted - (sum(words) {over(['source'], ['stretch'])} - words)"
    }
    cutoff_buckets = with_columns(
        null_safe_join(bucket_totals, quotas, ["source"]), remaining
    ).filter("missing > 0 AND missing <= words")
    by_draw = null_safe_join(bucketed, cutoff_buckets, ["source", "stretch"]).groupBy(
        "source", "stretch", "missing", "draw"
    )
    midpoint = {"halfway": f"sum(words) {over(['source'], ['draw'])} - words / 2"}
    cumulative = with_columns(by_draw.agg(*named_columns(words="sum(size)")), midpoint)
    cutoff = f"coalesce(max(if(halfway <= missing, draw, NULL)), min(draw) - {double(2.0**-53)})"
    return cumulative.groupBy("source").agg(*named_columns(last_draw=cutoff))


def _uniform_draw(seed: int) -> str:
    return uniform(["doc_id", "text"], seed, "mix")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = DEFAULT_SEED,
) -> MixPlan:
    """Compute document sizes in one scan and plan how many times each document is sampled.

    Sizes are word counts, 0 for null text. A null source is treated like any other. ``weights`` has columns
    ``source, weight``; sources that are missing from it or have no positive weight are excluded. Draws are hashes
    of id and text, so the plan is deterministic and duplicate rows are all counted and sampled identically. Empty
    input returns an empty mix.
    """
    if not (0 <= budget < math.inf and 0 <= max_epochs < math.inf):
        raise ValueError("budget and max_epochs must be finite and not negative")
    size = f"bigint(coalesce({word_count('text')}, 0))"
    sizes = materialise(
        docs.select(
            "doc_id", "source", *named_columns(size=size, draw=_uniform_draw(seed))
        )
    )
    clean_weights = weights.groupBy("source").agg(
        *named_columns(weight="sum(greatest(nanvl(double(weight), 0D), 0D))")
    )
    weighted_sources = null_safe_join(
        sizes.groupBy("source").agg(*named_columns(source_size="sum(size)")),
        clean_weights,
        ["source"],
        "left",
    )
    targets = allocate_targets(
        materialise(weighted_sources.na.fill(0.0, ["weight"])), budget, max_epochs
    )
    sources = with_columns(
        targets, {"epochs": "coalesce(floor(try_divide(target, source_size)), 0)"}
    )
    return MixPlan(
        sizes,
        null_safe_join(
            sources, _compute_sampling_cutoffs(sizes, sources), ["source"], "left"
        ),
        seed,
    )


def _with_copy_counts(df: DataFrame, plan: MixPlan, broadcast_bytes: int) -> DataFrame:
    joined = broadcast_or_salted_join(
        df, plan.sources, "source", "draw", broadcast_bytes
    )
    return with_columns(joined, {"copies": "epochs + if(draw <= last_draw, 1, 0)"})


def describe_mix(plan: MixPlan, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Return ``doc_id, size, source_size, target, taken, source, copies`` per document; ``taken`` is a word count."""
    rows = _with_copy_counts(plan.sizes, plan, broadcast_bytes)
    return rows.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        *named_columns(taken="size * copies"),
        "source",
        "copies",
    )


def apply_mix(
    docs: DataFrame, plan: MixPlan, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return each document as many times as the plan specifies, preserving all columns."""
    rows = docs.select(
        "source", *named_columns(draw=_uniform_draw(plan.seed), document="struct(*)")
    )
    repeated = _with_copy_counts(rows, plan, broadcast_bytes).selectExpr(
        "document", "explode(array_repeat(0, int(copies)))"
    )
    return repeated.select("document.*")
