"""Mixes sources to target weights by entropy balancing (Hainmueller, 2012).

Subject to each source meeting its token target, the sampling rates that minimize KL divergence from sampling every
document once are exp(tilt * size), capped at the maximum number of copies. A source's exponential tilt is the dual
variable of its constraint. Newton's method solves for all tilts together, with one aggregation over the size
histogram per iteration, and the rates are then rounded to integer copy counts.

Sources, tilts and histograms stay in DataFrames to support any number of sources. Only totals are collected.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    monotonically_increasing_id,
    nullif,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfwatch.functions.columns import ColumnOrName, as_column
from shelfwatch.llm.frames import ScratchSpace, temp_column_name, rank_within_groups
from shelfwatch.sources.store import quoted

BUDGET = 1.5
MAX_COPIES = 2

# Absolute and relative tolerances on the token target. A source has converged once it meets either.
TOLERANCE_TOKENS, TOLERANCE_SHARE = 0.5, 1e-9

# A rejected Newton step falls back to bisection, so this many iterations are enough to reach double precision.
MAX_STEPS = 100

RESULT_COLUMNS = ("size", "source_size", "target", "rate", "copies")


def word_count(text: ColumnOrName = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = BUDGET,
    max_copies: int = MAX_COPIES,
    size: ColumnOrName | None = None,
    source_column: str = "source",
) -> DataFrame:
    """Add the number of `copies` of each document for a mix of `budget` times the corpus size, allocated by `weights`.

    `weights` has columns `source` and `weight`. `size` is a document's token count, by default the word count of `text`.
    Also adds `size`, `source_size`, the source's `target` from `allocate_budget`, and the unrounded sampling `rate`.
    `copies` is the rate rounded up or down so that a source misses its target by at most half its largest document, and
    usually far less. The tilt favours long documents when upsampling a source and short ones when downsampling.

    Rows with a null source are grouped as one source. Sources without a finite positive weight are not sampled, and
    multiple weights for a source are summed. Documents with null, zero or negative size get size 0 and are not sampled.
    Ties between equal-sized documents are broken by row hash, so the mix is deterministic across runs and partitionings.
    Duplicate rows count as separate documents. No rows are dropped, and full rows are shuffled only for the final join.
    """
    if not (budget >= 0 and max_copies >= 1):
        raise ValueError(
            "The budget must not be negative, and at least one copy must be allowed"
        )
    scratch = ScratchSpace(docs.sparkSession, "mixing")
    metadata_col = temp_column_name()
    metadata = struct(
        monotonically_increasing_id().alias("serial"),
        _source_key(source_column).alias("source"),
        greatest(
            (word_count() if size is None else as_column(size)).cast("long"), lit(0)
        ).alias("size"),
        xxhash64(
            *(quoted(name) for name, dtype in docs.dtypes if "map<" not in dtype)
        ).alias("tie"),
    )
    staged = scratch.save(docs.withColumn(metadata_col, metadata).drop(*RESULT_COLUMNS))
    doc_metadata = staged.select(f"{metadata_col}.*")
    histogram = scratch.save(
        doc_metadata.groupBy("source", "size").agg(count("*").alias("documents"))
    )

    sources = allocate_budget(
        scratch.save(_weighted_sources(histogram, weights)), budget, max_copies
    )
    rates = histogram.join(
        solve_tilts(histogram, sources, max_copies, scratch), "source"
    )
    rates = rates.select(
        "source",
        "size",
        "documents",
        "source_size",
        "target",
        _sampling_rate(max_copies).alias("rate"),
    )
    quotas = rates.groupBy("source").applyInArrow(
        _with_quotas, rates.withColumn("quota", col("size")).schema
    )

    ranked = rank_within_groups(
        doc_metadata, ["source", "size"], ["tie"], scratch
    ).join(quotas, ["source", "size"])
    copies = (floor("rate") + (col("rank") < col("quota")).cast("int")).cast("int")
    result_col = temp_column_name()
    plan = ranked.withColumn("copies", copies).select(
        struct("serial", *RESULT_COLUMNS).alias(result_col)
    )
    joined = staged.join(
        plan.hint("shuffle_hash"),
        col(metadata_col)["serial"] == col(result_col)["serial"],
    )
    return joined.withColumns(
        {name: col(result_col)[name] for name in RESULT_COLUMNS}
    ).drop(metadata_col, result_col)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row from `mix_sources` `copies` times, adding a zero-based `copy` index."""
    return mixed.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )


def allocate_budget(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add each source's `target` by allocating `budget` times the total `source_size` in proportion to `weight`.

    Targets are capped at `max_copies` times the source's size. The excess is redistributed by weight among uncapped
    sources until no target exceeds its cap; any remainder is left unallocated.
    """
    cap = col("source_size") * max_copies
    tokens_per_weight = 0.0
    prev_num_capped = None
    while True:
        is_capped = col("weight") * tokens_per_weight >= cap
        total, allocated, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(cap.cast("double"), col("weight") * tokens_per_weight)
            )
        tokens_per_weight = max(
            tokens_per_weight, (budget * total - allocated) / float(uncapped_weight)
        )
        prev_num_capped = num_capped


def solve_tilts(
    histogram: DataFrame, sources: DataFrame, max_copies: int, scratch: ScratchSpace
) -> DataFrame:
    """Solve for the `tilt` at which each source's sampling rates meet its `target`, using Newton's method on the dual.

    The gradient is sampled tokens minus the target. Each document has one source, so the Hessian is diagonal. The tilt
    is bracketed by the values that give the mean rate to the source's shortest and longest documents; a step that would
    leave the current bracket falls back to bisection.
    """
    log_rate = ln(try_divide("target", "source_size"))
    tilt = col("tilt")
    target = col("target")
    bounds = log_rate / col("shortest"), try_divide(log_rate, "longest")
    fixed_tilt = when(target == 0, -math.inf).when(
        target >= col("source_size") * max_copies, math.inf
    )
    initial_tilt = coalesce(fixed_tilt, try_divide(log_rate, "typical"))
    state = {
        "tilt": initial_tilt,
        "low": least(*bounds),
        "high": greatest(*bounds),
        "is_open": fixed_tilt.isNull(),
    }
    duals = sources.withColumns(state).select("source", "source_size", "target", *state)

    rate = _sampling_rate(max_copies)
    tokens = col("documents") * col("size") * rate
    slope = when(rate < max_copies, tokens * col("size"))
    residual = col("taken") - target
    is_active = coalesce(
        F.abs(residual) > greatest(lit(TOLERANCE_TOKENS), target * TOLERANCE_SHARE),
        lit(False),
    )
    low = when(residual < 0, tilt).otherwise(col("low"))
    high = when(residual > 0, tilt).otherwise(col("high"))
    newton = tilt - try_divide(residual, "curvature")
    next_tilt = (
        when(~is_active, tilt)
        .when((newton > low) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )

    for _ in range(MAX_STEPS):
        bins = histogram.join(
            duals.filter("is_open").select("source", "tilt"), "source"
        )
        moments = bins.groupBy("source").agg(
            _stable_sum(tokens).alias("taken"), _stable_sum(slope).alias("curvature")
        )
        updated = duals.join(moments, "source", "left").withColumns(
            {"tilt": next_tilt, "low": low, "high": high, "is_open": is_active}
        )
        progress, prev_duals = Observation(), duals
        duals = scratch.save(
            updated.drop("taken", "curvature").observe(
                progress, count_if("is_open").alias("open")
            )
        )
        scratch.discard(prev_duals)
        if not progress.get["open"]:
            return duals
    raise ArithmeticError(
        f"{progress.get['open']} sources are not balanced after {MAX_STEPS} steps"
    )


def round_rates(
    sizes: np.ndarray, doc_counts: np.ndarray, rates: np.ndarray
) -> np.ndarray:
    """Return how many documents of each size to round up to preserve a source's token total. `sizes` must be descending.

    Each bin's rounding error carries over to smaller sizes, which can correct it at a finer granularity. A quota is
    clamped only to keep the remaining tokens within the capacity of the remaining bins.
    """
    fractions = rates % 1
    tokens = np.where(fractions > 0, sizes * doc_counts, 0)
    tail_capacity, tail_expected = (
        total.sum() - np.cumsum(total) for total in (tokens, tokens * fractions)
    )
    quotas = np.zeros(len(sizes), np.int64)
    remaining = float(tokens @ fractions)
    for i in np.flatnonzero(tokens).tolist():
        size = int(sizes[i])
        lower = math.ceil((remaining - tail_capacity[i]) / size)
        upper = math.floor(remaining / size)
        if lower > upper:
            quota = (
                lower
                if lower * size - remaining
                < remaining - tail_capacity[i] - upper * size
                else upper
            )
        else:
            quota = min(max(round((remaining - tail_expected[i]) / size), lower), upper)
        quotas[i] = quota = min(max(quota, 0), int(doc_counts[i]))
        remaining -= quota * size
    return quotas


def _with_quotas(cells: pa.Table) -> pa.Table:
    """Add a round-up `quota` to one source's histogram. A source of n tokens has under sqrt(2n) distinct positive sizes."""
    cells = cells.sort_by([("size", "descending")])
    quotas = round_rates(
        *(cells[name].to_numpy() for name in ("size", "documents", "rate"))
    )
    return cells.append_column("quota", pa.array(quotas))


def _source_key(source_column: str) -> Column:
    """Build a non-null join key that distinguishes a null source from an empty string."""
    return coalesce(concat(lit("="), col(source_column).cast("string")), lit(""))


def _weighted_sources(histogram: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each source's size, `weight`, and `shortest`, `longest` and `typical` (token-weighted mean) document size."""
    size = col("size")
    tokens = col("size") * col("documents")
    sources = histogram.groupBy("source").agg(
        F.sum(tokens).alias("source_size"),
        F.min(nullif(size, lit(0))).alias("shortest"),
        F.max(size).alias("longest"),
        try_divide(_stable_sum(tokens.cast("double") * size), F.sum(tokens)).alias(
            "typical"
        ),
    )
    weight = greatest(col("weight").try_cast("decimal(38, 18)"), lit(0))
    source_weights = weights.groupBy(_source_key("source").alias("source")).agg(
        F.sum(weight).alias("weight")
    )
    return sources.join(source_weights, "source", "left").fillna({"weight": 0})


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(max_copies))
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _stable_sum(terms: Column) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.sum(terms.cast("decimal(38, 9)")).cast("double")
