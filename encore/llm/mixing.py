"""Resample sources to target sizes by entropy balancing (Hainmueller, "Entropy Balancing for Causal Effects", 2012).

Per-document sampling rates r minimise the relative entropy to sampling every document once, subject to
sum(r * size) = target for each source and r <= ``max_repeats``. The solution is an exponential tilt,
r = min(max_repeats, exp(tilt * size)), where each source's tilt minimises the convex dual. Both upsampling and
downsampling therefore affect long documents the most. Tilts are solved with Newton's method, and order sampling
(Rosén, "On Sampling with Probability Proportional to Size", 1997) rounds the rates to integer copy counts.

The solver iterates only over counts aggregated by source and size; the documents themselves are not shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.errors import EncoreError
from encore.functions.values import deterministic_uniform, total
from encore.operators.joins import Dimension
from encore.operators.ranking import with_running_totals
from encore.sources.scratch import Store, materialize, working_tables

_TOLERANCE = 1e-9
_STEPS_PER_JOB = 8
_MAX_JOBS = 25

# Null-safe join key derived from the source column.
_KEY = "_mix_source"
_PLAN = "_mix_plan"


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = docs.select("source", F.lit(0).alias("all")).distinct()
    ranked = with_running_totals(
        sources, ["all"], [F.asc_nulls_last("source")], {"rank": F.lit(1)}
    )
    index = ((F.col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), index).alias("weight"),
    )


def compute_source_targets(
    docs: DataFrame, weights: DataFrame, scale: float, max_repeats: int
) -> DataFrame:
    """Allocate ``scale`` times the total ``size`` across sources by weight, returning ``source`` and ``target``.

    Each target is capped at ``max_repeats`` times the source's size, and the excess is redistributed to other sources.
    A source without a weight gets a target of 0. Multiple weights for the same source are summed.
    """
    sizes = docs.groupBy(_source_key(), "source").agg(total(_size()).alias("size"))
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = materialize(
        sizes.join(source_weights, _KEY, "left").fillna({"weight": 0.0}), "sources"
    )
    weight = F.col("weight")
    cap = F.col("size") * float(max_repeats)

    multiplier = 0.0
    while True:
        is_capped = weight * multiplier >= cap
        aggregates = (
            total("size"),
            total(F.when(is_capped, cap)),
            total(F.when(~is_capped, weight)),
        )
        total_size, capped_total, uncapped_weight = sources.agg(*aggregates).first()
        next_multiplier = (
            (scale * total_size - capped_total) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_multiplier <= multiplier * (1 + 1e-15):
            return sources.select(
                "source", F.least(weight * multiplier, cap).alias("target")
            )
        multiplier = next_multiplier


@dataclass(frozen=True)
class MixPlan:
    """Per-source size, target, tilt and rounding cutoff, used to compute each row's copy count independently."""

    plans: Dimension
    max_repeats: int
    seed: int

    def with_copies(self, docs: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target``, ``rate`` and ``copies`` to the rows this plan was built from.

        Existing columns with these names are overwritten.
        """
        plan, rate = F.col(_PLAN), F.col("rate")
        rounds_up = F.coalesce(
            _rounding_priority(self.seed) <= plan["cutoff"], F.lit(False)
        )
        return (
            self.plans.attach(docs.drop(_PLAN).withColumn(_KEY, _source_key()), [_KEY])
            .withColumns({"source_size": plan["source_size"], "target": plan["target"]})
            .withColumn("rate", _sampling_rate(plan["tilt"], self.max_repeats))
            .withColumn("copies", F.floor(rate).cast("int") + rounds_up.cast("int"))
            .drop(_KEY, _PLAN)
        )


def plan_mix(
    docs: DataFrame, targets: DataFrame, max_repeats: int, seed: int = 0
) -> MixPlan:
    """Build a plan that derives each row's copy count from its ``doc_id``, ``source`` and ``size``.

    Sampling rates are rounded up or down so that each source is within half a document of its target, provided the
    target is reachable under ``max_repeats``. The result is deterministic for a given input and seed.

    Null is treated as a regular source. Sources missing from ``targets`` and rows with a size of 0 or null get no
    copies. Rows with the same id, source and size are all counted, but are rounded together as one document. Empty
    input produces an empty plan.
    """
    source_targets = targets.groupBy(_source_key()).agg(
        F.sum("target").cast("double").alias("target")
    )
    with working_tables() as store:
        counts = store(
            docs.groupBy(_source_key(), "doc_id", _size().alias("size")).count(),
            "sizes",
        )
        cells = counts.groupBy(_KEY, "size").agg(
            F.sum(F.col("count") * F.col("size")).alias("tokens")
        )
        tilts = _solve_tilts(
            cells.join(source_targets, _KEY, "left").fillna({"target": 0.0}),
            max_repeats,
            store,
        )
        rates = (
            Dimension(tilts)
            .attach(counts, [_KEY])
            .withColumn("rate", _sampling_rate(F.col("tilt"), max_repeats))
        )
        plan = tilts.join(_rounding_cutoffs(rates, seed), _KEY, "left")
        plan = plan.select(
            _KEY, F.struct("source_size", "target", "tilt", "cutoff").alias(_PLAN)
        )
        return MixPlan(Dimension.stored(plan, "mix"), max_repeats, seed)


def repeat_rows(docs: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    return docs.filter(F.col("copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _source_key() -> Column:
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias(_KEY)


def _size() -> Column:
    return F.greatest(F.col("size").cast("long"), F.lit(0))


def _sampling_rate(tilt: Column, max_repeats: int) -> Column:
    return F.when(
        _size() > 0, F.least(F.exp(tilt * _size()), F.lit(float(max_repeats)))
    ).otherwise(0.0)


def _solve_tilts(cells: DataFrame, max_repeats: int, store: Store) -> DataFrame:
    """Solve for each source's ``tilt`` and compute its token shortfall (``missing``) with all rates rounded down.

    ``cells`` has one row per source and size. A source with n tokens has fewer than sqrt(2n) + 1 such rows, so even
    the largest source fits in one window partition.
    """
    window = Window.partitionBy(_KEY)
    size, tokens, target, tilt = map(F.col, ("size", "tokens", "target", "tilt"))
    log_ratio = (
        F.when((target <= 0) | (F.col("source_size") == 0), float("-inf"))
        .when(target >= F.col("source_size") * max_repeats, float("inf"))
        .otherwise(F.log(target / F.col("source_size")))
    )
    # Bracket the tilt between the solutions for all documents having size 1 and all having the source's maximum size.
    max_size_tilt = log_ratio / F.greatest(F.max(size).over(window), F.lit(1))
    weighted_mean_size = F.try_divide(
        F.sum(tokens * size.cast("double")).over(window), "source_size"
    )
    cells = cells.withColumn("source_size", F.sum(tokens).over(window)).withColumns(
        {
            "low": F.least(log_ratio, max_size_tilt),
            "high": F.greatest(log_ratio, max_size_tilt),
            "tilt": log_ratio / F.coalesce(weighted_mean_size, F.lit(1)),
        }
    )

    rate = _sampling_rate(tilt, max_repeats)
    excess = F.col("excess")
    derivatives = {
        "excess": F.sum(tokens * rate).over(window) - target,
        "curvature": F.sum(F.when(rate < max_repeats, tokens * rate * size)).over(
            window
        ),
    }
    updated_bounds = {
        "low": F.when(excess < 0, tilt).otherwise(F.col("low")),
        "high": F.when(excess > 0, tilt).otherwise(F.col("high")),
    }
    converged = (F.abs(excess) <= _TOLERANCE * target) | (F.col("low") == F.col("high"))
    newton = tilt - F.try_divide(excess, "curvature")
    midpoint = F.signum(tilt) * F.sqrt(F.col("low") * F.col("high"))
    step = (
        F.when(converged, tilt)
        .when((newton > F.col("low")) & (newton < F.col("high")), newton)
        .otherwise(midpoint)
    )

    for _ in range(_MAX_JOBS):
        for _ in range(_STEPS_PER_JOB):
            cells = (
                cells.withColumns(derivatives)
                .withColumns(updated_bounds)
                .withColumn("tilt", step)
            )
        cells = store(cells, "tilts")
        if cells.filter(~converged).isEmpty():
            shortfall = (target - F.sum(tokens * F.floor(rate))).alias("missing")
            return store(
                cells.groupBy(_KEY, "source_size", "target", "tilt").agg(shortfall),
                "tilts",
            )
    raise EncoreError("the mixing rates did not converge")


def _rounding_priority(seed: int) -> Column:
    """Return the order-sampling priority, or null for an integer rate. Lower values are rounded up first.

    The probability of rounding up approximates the fractional part of the rate.
    """
    uniform = deterministic_uniform([_KEY, "doc_id"], "mix", seed)
    fraction = F.col("rate") - F.floor("rate")
    return F.try_divide(uniform * (1 - fraction), (1 - uniform) * fraction)


def _rounding_cutoffs(rates: DataFrame, seed: int) -> DataFrame:
    """Return the largest priority to round up per source. Large sources are summed across ranges in parallel."""
    tokens = F.col("count") * F.col("size")
    eligible = rates.select(
        _KEY,
        "missing",
        tokens.alias("tokens"),
        _rounding_priority(seed).alias("priority"),
    ).dropna()
    totals = with_running_totals(
        eligible,
        [_KEY],
        [F.col("priority"), F.col("tokens")],
        {"so_far": F.col("tokens")},
    )
    reduces_error = F.col("so_far") - F.col("tokens") / 2 < F.col("missing")
    return (
        totals.filter(reduces_error)
        .groupBy(_KEY)
        .agg(F.max("priority").alias("cutoff"))
    )
