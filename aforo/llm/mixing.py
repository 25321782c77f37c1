"""Source mixing with target weights that vary during training.

A source's schedule lists its weights at evenly spaced knots from the start of training (position 0) to the end
(position 1), with linear interpolation in between. Its integral is the source's overall weight, which determines its
target word count. The normalized integral up to a position (the CDF) is the fraction of those words consumed by then.
Inverting the CDF gives each document its position, and sorting by position interleaves the sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from aforo.llm.frames import PassthroughColumns, let, materialize
from aforo.llm.ranges import with_rank
from aforo.llm.words import word_count
from aforo.operators.partitions import shuffle_partitions

# Each source is summed in this many blocks per shuffle partition, so a large source is spread across all tasks.
_BLOCKS_PER_PARTITION = 8

# The high bits of the document hash split each source into 64 segments. Sampling can start at any segment boundary.
_SEGMENT_BITS = 6


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign a ``schedule`` to each ``source`` round-robin, with sources in code point order and null last."""
    sources = with_rank(
        documents.select("source").distinct(), "rank", asc_nulls_last("source")
    )
    choices = array(
        *(array(*(lit(float(weight)) for weight in schedule)) for schedule in schedules)
    )
    return sources.select(
        "source", choices[(col("rank") % len(schedules)).cast("int")].alias("schedule")
    )


def mix_sources(
    documents: DataFrame, schedules: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Build a training mix of ``budget`` times the corpus word count, range-sorted by ``position``.

    ``schedules`` has a ``schedule`` for each ``source``. The budget is allocated by overall weight. Each source is
    capped at ``max_epochs`` times its word count, and the excess is redistributed to the others. A source is read
    cyclically in hash order, and a whole document is sampled whenever its midpoint falls within the target. The result
    is deterministic, and each source is within half a document of its target. The start offset is chosen so that the
    target ends at or near a document boundary, which keeps long documents from causing a large error.

    Returns one row per sampled copy of a document. Unsampled documents get one row with a null position, sorted last.
    These columns are added or replaced: ``size`` and ``source_size`` in words, the source's ``target``,
    ``n_copies``, the 0-based ``copy_no``, and ``position``.

    A null source is treated like any other. Documents with no words, and sources with no schedule or zero weight, are
    never sampled. Null and negative weights count as 0. If a source has several schedules, the maximum is used. Each
    row is a separate document, even if it is a duplicate or has no id. Empty input produces empty output.
    """
    if budget < 0 or max_epochs < 0:
        raise ValueError("the budget and the number of epochs cannot be negative")
    n_blocks = _BLOCKS_PER_PARTITION * shuffle_partitions(documents.sparkSession)
    passthrough = PassthroughColumns(documents)
    doc_hash = shiftrightunsigned(
        xxhash64(passthrough["doc_id"], passthrough["text"]), 1
    )
    sized_docs = passthrough.rows.select(
        "*",
        _source_key(passthrough["source"]),
        word_count(passthrough["text"]).alias("size"),
        doc_hash.alias("lot"),
        shiftright(doc_hash, 63 - _SEGMENT_BITS).alias("stretch"),
        shiftright(doc_hash, 63 - max(_SEGMENT_BITS, n_blocks.bit_length())).alias(
            "block"
        ),
    )
    blocks = materialize(
        sized_docs.groupBy("source_key", "stretch", "block").agg(
            F.sum("size").alias("size")
        ),
        "source-blocks",
    )
    sources = _with_start_offsets(
        _with_target_word_counts(
            _compute_source_weights(blocks, schedules), budget, max_epochs
        )
    )

    join_keys = ["source_key", "block"]
    block_offset = _exclusive_running_sum(
        Window.partitionBy("source_key").orderBy("block")
    )
    block_plans = blocks.select(*join_keys, block_offset.alias("before_block")).join(
        sources, "source_key"
    )
    doc_offset = col("before_block") + _exclusive_running_sum(
        Window.partitionBy(*join_keys).orderBy("lot")
    )
    midpoint = _epoch_offset(doc_offset - col("start")) + col("size") / 2
    with_midpoints = sized_docs.join(block_plans.hint("merge"), join_keys).withColumn(
        "middle", midpoint
    )

    n_epochs = ceil(try_divide(col("target") - col("middle"), col("source_size")))
    with_counts = with_midpoints.withColumn(
        "n_copies", when(col("size") > 0, greatest(n_epochs, lit(0))).otherwise(0)
    )
    copies = with_counts.withColumn(
        "copy_no", explode(sequence(lit(0), greatest("n_copies", lit(1)) - 1))
    )
    target_fraction = (col("copy_no") * col("source_size") + col("middle")) / col(
        "target"
    )
    position = when(
        col("n_copies") > 0,
        schedule_quantile(col("schedule"), col("areas"), target_fraction),
    )
    plan_columns = {
        name: col(name)
        for name in ("size", "source_size", "target", "n_copies", "copy_no")
    }
    mixed = passthrough.restore(copies, **plan_columns, position=position)
    return mixed.orderBy(asc_nulls_last("position"), "doc_id", "copy_no")


def cumulative_areas(schedule: Column) -> Column:
    """Integrate a schedule from position 0 to each of its knots using the trapezoidal rule."""
    n_steps = size(schedule) - 1
    return aggregate(
        sequence(lit(1), n_steps),
        array(lit(0.0)),
        lambda areas, i: array_append(
            areas, areas[i - 1] + (schedule[i - 1] + schedule[i]) / 2 / n_steps
        ),
    )


def schedule_quantile(schedule: Column, areas: Column, fraction: Column) -> Column:
    """Return the position where a schedule's cumulative area reaches ``fraction`` of its total, for 0 < fraction <= 1."""
    n_steps = size(schedule) - 1
    target_area = fraction * element_at(areas, -1)

    def solve_in_step(step: Column) -> Column:
        weight = schedule[step]
        slope = schedule[step + 1] - schedule[step]
        residual = (target_area - areas[step]) * n_steps
        # Solve weight * x + slope * x**2 / 2 = residual, in a form that is also valid when the slope is zero.
        return (
            step
            + 2
            * residual
            / (
                weight
                + sqrt(greatest(weight * weight + 2 * slope * residual, lit(0.0)))
            )
        ) / n_steps

    return let(
        size(F.filter(areas, lambda area: area < target_area)) - 1, solve_in_step
    )


def _source_key(source: Column) -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), source.cast("string")), lit("")).alias(
        "source_key"
    )


def _exclusive_running_sum(window: WindowSpec) -> Column:
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "size"
    )


def _epoch_offset(word_offset: Column) -> Column:
    return pmod(word_offset, greatest("source_size", lit(1)))


def _compute_source_weights(blocks: DataFrame, schedules: DataFrame) -> DataFrame:
    segments = blocks.groupBy("source_key", "stretch").agg(F.sum("size").alias("size"))
    offsets = segments.withColumn(
        "edge",
        _exclusive_running_sum(Window.partitionBy("source_key").orderBy("stretch")),
    )
    sizes = offsets.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), collect_set("edge").alias("edges")
    )
    deduplicated_schedules = schedules.groupBy(_source_key(col("source"))).agg(
        F.max("schedule").alias("schedule")
    )
    weights = transform(
        col("schedule").cast("array<double>"), lambda weight: greatest(weight, lit(0.0))
    )
    constant_schedule = array_repeat(coalesce(get(weights, 0), lit(0.0)), 2)
    sources = (
        sizes.join(deduplicated_schedules, "source_key", "left")
        .withColumn(
            "schedule", when(size(weights) > 1, weights).otherwise(constant_schedule)
        )
        .withColumn("areas", cumulative_areas(col("schedule")))
        .withColumn("weight", element_at("areas", -1))
    )
    return materialize(sources, "sources")


def _with_target_word_counts(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit weight until capped sources' excess is redistributed."""
    max_words = col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= max_words
        remaining_words, remaining_weight = sources.agg(
            F.sum("source_size") * float(budget)
            - F.sum(when(is_capped, max_words).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight * (1 + 1e-12)
        ):
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, max_words)
            )
        words_per_weight = remaining_words / remaining_weight


def _with_start_offsets(sources: DataFrame) -> DataFrame:
    """Add ``start``: the segment boundary in ``edges`` from which the target ends closest to a boundary."""

    def score_start(start: Column) -> Column:
        overshoots = transform(
            "edges", lambda end: _epoch_offset(end - start - col("target"))
        )
        errors = transform(
            overshoots,
            lambda overshoot: least(overshoot, col("source_size") - overshoot),
        )
        return struct(F.round(array_min(errors), 1).alias("miss"), start.alias("start"))

    return sources.withColumn(
        "start", array_min(transform("edges", score_start))["start"]
    ).drop("edges")
