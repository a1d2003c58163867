"""Source mixing with target weights that change over a training run, using only built-in Spark functions.

A schedule gives each `source` its `weights` at evenly spaced points from the start of training (0) to the end (1),
linearly interpolated. The area under that curve determines how many words the source supplies. The area up to a given
time is its cumulative demand, and inverting that function gives each document's position in training.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    transform,
    try_mod,
    when,
    xxhash64,
)

from lastleg.llm.documents import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    deduplicate_by_key,
    key_columns,
    text_or_empty,
    unpack_row,
)
from lastleg.llm.steps import let, checkpoint, with_prefix_sum
from lastleg.operators.joins import join_lookup


def tiered_schedule(documents: DataFrame) -> DataFrame:
    """Build a schedule with mean weights 1, 2, 3, 1, ... for the sources in code point order, nulls last.

    All weights start at 2, so training begins with a uniform mix and shifts towards the higher-weighted sources.
    """
    sources = checkpoint(documents.select(_source().alias("source")).distinct())
    mean_weight = col("rank") % 3 + 1.0
    ranked = with_prefix_sum(sources, [asc_nulls_last("source")], lit(1), "rank")
    return ranked.select(
        "source", array(lit(2.0), 2 * mean_weight - 2).alias("weights")
    )


def plan_mix(
    documents: DataFrame,
    schedule: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document is sampled during training.

    The total word budget is `budget` times the corpus word count. Each source is capped at `max_epochs` times its own
    word count, and any shortfall is redistributed to the others by weight. A source is read repeatedly in an order
    shuffled by `seed`. Documents are never split, so the last epoch adds or drops the shortest ones to meet the target.
    The total ends within half a document of the target, and that document is short if the source has enough short ones.

    Returns one row per input row, including duplicates, with `doc_id`, `source`, the document and source word counts
    (`size`, `source_size`), the source's `target`, the words `taken` and the scheduled `positions` (0 to 1). Null is
    treated as a regular source. Texts without words and sources without weight are never sampled. Null and negative
    weights count as 0, and if a source has several schedules the greatest is used. Other columns are ignored, empty
    input gives an empty plan, and only the word count of each text is retained.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    sizes = checkpoint(
        documents.select(
            "doc_id",
            *key_columns(_source()),
            _source().alias("source"),
            size.alias("size"),
        )
    )
    shuffled = with_prefix_sum(
        sizes,
        ["source", xxhash64(lit(seed), *DOCUMENT_KEY), *DOCUMENT_KEY],
        col("size"),
        "before",
    )
    sources = checkpoint(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    sources = with_prefix_sum(sources, ["source"], col("source_size"), "source_start")
    sources = _with_targets(
        checkpoint(join_lookup(sources, _build_demand_curves(schedule), ["source"])),
        budget,
        max_epochs,
    )

    midpoint = _document_midpoint("before")
    offsets = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda n: midpoint + n * col("source_size"),
    )
    sampled_offsets = F.filter(
        offsets, lambda offset: (offset < col("target")) & (col("size") > 0)
    )
    positions = transform(
        sampled_offsets,
        lambda offset: _time_at_area(offset / col("target") * col("weight")),
    )
    return _fit_to_targets(join_lookup(shuffled, sources, ["source"])).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * F.size(sampled_offsets)).alias("taken"),
        "source",
        positions.alias("positions"),
        *DOCUMENT_KEY,
    )


def training_order(
    documents: DataFrame, plan: DataFrame, position_as: str | None = "position"
) -> DataFrame:
    """Return each document once per scheduled position in the plan, globally sorted by position and then by id.

    All columns are preserved. If `position_as` is set, the position is added under that name.
    """
    scheduled = plan.select(*DOCUMENT_KEY, explode("positions").alias("position"))
    ordered = scheduled.join(
        deduplicate_by_key(documents, _source()), DOCUMENT_KEY
    ).orderBy("position", *DOCUMENT_KEY)
    return unpack_row(
        ordered, **({position_as: col("position")} if position_as else {})
    )


def _source() -> Column:
    return col("source").cast("string")


def _build_demand_curves(schedule: DataFrame) -> DataFrame:
    """Return each source's `weights`, the cumulative `areas` under that curve, and the total area as `weight`."""
    clipped = transform(
        F.max(col("weights").cast("array<double>")),
        lambda weight: greatest(weight, lit(0.0)),
    )
    weights, areas = col("weights"), col("areas")
    num_segments = F.size(weights) - 1

    def accumulate_area(acc: Column, i: Column) -> Column:
        return array_append(
            acc, acc[i - 1] + (weights[i - 1] + weights[i]) / 2 / num_segments
        )

    return (
        schedule.groupBy(_source().alias("source"))
        .agg(clipped.alias("weights"))
        .filter(F.size(weights) > 0)
        .withColumn(
            "weights",
            when(num_segments == 0, concat(weights, weights)).otherwise(weights),
        )
        .withColumn(
            "areas",
            aggregate(sequence(lit(1), num_segments), array(lit(0.0)), accumulate_area),
        )
        .withColumn("weight", areas[num_segments])
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit of weight until the capped sources meet the budget."""
    weight = coalesce("weight", lit(0.0))
    capacity = col("source_size") * max_epochs
    rate = 0.0
    while True:
        is_capped = weight * rate >= capacity
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            # Decimal sums are order-independent, which keeps reruns deterministic.
            F.sum(when(~is_capped, weight.cast("decimal(38,18)"))),
        ).first()
        next_rate = (
            (budget * total_words - capped_words) / float(uncapped_weight)
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return sources.withColumn(
                "target", least(weight * rate, capacity.cast("double"))
            )
        rate = next_rate


def _fit_to_targets(df: DataFrame) -> DataFrame:
    """Move a few documents across the cutoff of their source's last epoch and recompute the `before` prefix sum.

    Documents included in that epoch are ranked longest first, followed by the rest shortest first, so the cutoff falls
    among the shortest. A document too long for one side of the cutoff is ranked with the larger side.
    """
    size = col("size")
    cutoff = try_mod("target", "source_size")
    unused = col("source_size") - cutoff
    is_included = when(size > least(cutoff, unused), cutoff > unused).otherwise(
        _document_midpoint("before") < cutoff
    )
    ranked = with_prefix_sum(
        df,
        ["source", when(is_included, -size).otherwise(size), "before"],
        size,
        "outranked_by",
    )
    return with_prefix_sum(
        ranked,
        ["source", _document_midpoint("outranked_by") >= cutoff, "before"],
        size,
        "before",
    )


def _document_midpoint(prefix_sum_col: str) -> Column:
    """Return the word offset of a document's midpoint within its source, based on the given prefix sum."""
    return col(prefix_sum_col) - col("source_start") + col("size") / 2


def _time_at_area(area: Column) -> Column:
    """Return the time at which the row's cumulative weight reaches `area` (> 0), by solving its segment's quadratic."""
    weights, areas = col("weights"), col("areas")
    num_segments = F.size(weights) - 1

    def solve_segment(i: Column) -> Column:
        remaining = (area - areas[i]) * num_segments
        start_weight = weights[i]
        slope = weights[i + 1] - weights[i]
        weight_at_time = sqrt(
            greatest(start_weight * start_weight + 2 * slope * remaining, lit(0.0))
        )
        return (i + 2 * remaining / (start_weight + weight_at_time)) / num_segments

    return let(
        F.size(F.filter(areas, lambda cumulative_area: cumulative_area < area)) - 1,
        solve_segment,
    )
