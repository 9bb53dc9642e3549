"""Mix sources to target weights with Pfair scheduling, using only DataFrame operations.

Each source's documents form a stream (the ``line`` column) in seeded order, split into fixed-size blocks. Block ``j``
of a source with weight ``w`` is released at slot ``floor(j / w)`` and is due before slot ``ceil((j + 1) / w)``. Each
slot is assigned to the released block with the earliest deadline, so after any number of slots every source is less
than one block ahead of or behind its target.

Slots are split into segments (the ``leg`` column) that are scheduled in parallel. A segment's initial state is
derived from the blocks released shortly before it, so the result matches a sequential pass without requiring one.

The scheduler picks among lanes, normally one per stream; a turn is a block's index within its lane. Filling a slot
scans every lane, and a segment's lookback is the longest interval between turns of any lane. To bound both costs,
the lowest-weight sources beyond the lane limit, and those with under 1/10,000 of the total weight, share one lane
with their combined weight. Its turns are distributed through a binary tree, with a two-way Pfair schedule at each
split (fork). Such a source keeps its own weight and blocks. Its error in blocks is at most its fraction of the lane
plus half its fraction of each subtree containing it: under one block for similar weights, and never more than one
block plus half a block per split.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_min,
    array_position,
    array_repeat,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from netloft.functions.evaluation import bind
from netloft.operators.joins import prepare_lookup
from netloft.operators.ordering import add_row_numbers
from netloft.session import settle, materialize_with_metrics

_WEIGHT_RESOLUTION = 10_000
_FINE_WEIGHT_RESOLUTION = 10**15
_MAX_LANES = 256
_SEGMENT_SLOTS = 2000
_STRETCH = 100
_BUCKET_ROWS = 2000
# Products of shares and slots overflow a long.
_WIDE_DECIMAL = "decimal(38,0)"


@dataclass(frozen=True)
class Mixture:
    """Relative ``weights`` of named sources. Unlisted sources, including the null source, share the weight ``other``.

    Unlisted sources are treated as one source, unless ``others`` provides a ``weight`` for each ``source``.
    ``budget`` is the total size of the mix. If unset, the mix ends when the first weighted source is exhausted.
    """

    weights: Mapping[str, float]
    other: float = 0.0
    budget: float | None = None
    others: DataFrame | None = None

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.other)
        ):
            raise ValueError("weights must be finite and not negative")


def compute_document_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Return the columns needed for scheduling (``doc_id``, ``source`` and ``size``), materialized for reuse.

    ``size`` is the quantity the weights apply to: characters by default, a token count, or 1 to count documents.
    Null or empty documents get size 1 so that they are still scheduled. Rows with a null id are dropped.
    """
    doc_size = greatest((length("text") if size is None else size).cast("long"), lit(1))
    sizes = docs.select("doc_id", col("source").cast("string"), doc_size.alias("size"))
    return settle(sizes.filter(col("doc_id").isNotNull()))


def build_temperature_mixture(
    sizes: DataFrame, temperature: float = 2.0, least: float = 0.8, named: int = 255
) -> Mixture:
    """Weight sources by ``size ** (1 / temperature)``, downsampling large ones without repeating small ones.

    The budget is limited by the smallest source, but always covers at least the fraction ``least`` of the corpus.
    A source too small for that budget has its weight capped so that it is consumed exactly once. Every source gets
    its own weight: the ``named`` largest in ``weights``, and the rest in the ``others`` DataFrame.
    """
    size = col("size")
    raw_weight = F.pow("size", 1 / temperature)
    totals = settle(sizes.groupBy("source").agg(F.sum("size").alias("size")))
    stats = totals.agg(
        count("*"), F.sum(size), F.sum(raw_weight), F.min(size / raw_weight)
    )
    num_sources, corpus_size, weight_sum, scale = stats.first()
    if not num_sources:
        return Mixture({}, budget=0)
    budget = max(least * corpus_size, scale * weight_sum)
    # Water-filling: a source contributes min(size, scale * raw_weight). Any shortfall raises the scale for the rest.
    scale, prev_num_capped = budget / weight_sum, 0
    while True:
        is_capped = size <= scale * raw_weight
        num_capped, capped_size, weight_sum = totals.agg(
            count_if(is_capped),
            F.sum(when(is_capped, size)),
            F.sum(when(~is_capped, raw_weight)),
        ).first()
        if num_capped <= prev_num_capped or num_capped == num_sources:
            break
        scale = (budget - capped_size) / weight_sum
        prev_num_capped = num_capped
    allocations = totals.withColumn("weight", F.least(size, scale * raw_weight))
    largest = (
        allocations.filter(col("source").isNotNull())
        .orderBy(desc("size"), "source")
        .limit(named)
    )
    weights = dict(largest.select("source", "weight").collect())
    if len(weights) == num_sources:
        return Mixture(weights, budget=budget)
    others = allocations.filter(~_is_source_in(list(weights))).select(
        "source", "weight"
    )
    return Mixture(weights, others.agg(F.sum("weight")).first()[0], budget, others)


def schedule_blocks(
    sizes: DataFrame, mixture: Mixture, block_size: int = 8192, seed: int = 0
) -> DataFrame:
    """Assign a slot to every block of every source in the output of ``compute_document_sizes``.

    The result has one row per document and block it overlaps: ``doc_id``, ``source``, the ``start`` and
    ``length`` of that span of the document, its ``offset`` in the ``block``, the source's ``weight``, and the
    block's ``release``, ``deadline`` and ``slot``. ``in_mix`` indicates whether the slot is within the budget.

    No documents are dropped: those from a zero-weight source have a null slot, and an exhausted source leaves its
    slots unused. Weights of absent sources are ignored. The others are accurate to 14 decimal places for a mix of
    any length. Deadline ties are broken by source order. Duplicate rows are scheduled separately, and empty input
    returns no rows.

    A block in the shared lane takes the release and deadline of its assigned turn. When a shared lane exists, many
    blocks are only partly full, so ``in_mix`` indicates whether a block starts within its source's share of the budget.
    """
    has_own_stream = _is_source_in(list(mixture.weights)) | lit(
        mixture.others is not None
    )
    stream_docs = sizes.withColumn(
        "line", struct(when(has_own_stream, col("source")).alias("source"))
    )
    streams, shares, has_shared_lane = _assign_lanes(
        _build_weighted_streams(stream_docs, mixture),
        max(_MAX_LANES, len(mixture.weights) + 1),
    )

    def with_slots(blocks: DataFrame) -> DataFrame:
        turn = (
            coalesce(aggregate("forks", col("block"), _parent_turn), "block")
            if has_shared_lane
            else col("block")
        )
        return _assign_slots(
            blocks.withColumn("turn", turn).drop("forks", "line", "rows", "supply"),
            shares,
        )

    if mixture.budget is None:
        stream_ends = with_slots(
            streams.withColumn(
                "block", expr(f"(supply + {block_size - 1}) div {block_size}")
            )
        )
        in_mix = col("slot") < (stream_ends.agg(F.min("slot")).first()[0] or 0)
    elif has_shared_lane:
        in_mix = col("block") * block_size < col("weight") * mixture.budget * (
            1 - 1e-12
        )
    else:
        in_mix = col("slot") < math.ceil(mixture.budget / block_size)

    block_range = expr(
        f"sequence(before div {block_size}, (before + size - 1) div {block_size})"
    )
    doc_offsets = _with_stream_offsets(
        stream_docs.join(streams.select("line", "rows"), "line"), seed
    )
    spans = with_slots(
        doc_offsets.join(streams, "line").withColumn("block", explode(block_range))
    )
    span_start = greatest("before", col("block") * block_size)
    return spans.select(
        "doc_id",
        "source",
        (span_start - col("before")).alias("start"),
        (
            F.least(col("before") + col("size"), (col("block") + 1) * block_size)
            - span_start
        ).alias("length"),
        (span_start % block_size).alias("offset"),
        "block",
        "weight",
        "release",
        "deadline",
        "slot",
        coalesce(in_mix, lit(False)).alias("in_mix"),
    )


def mix_documents(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that start within the mix, untruncated and sorted in schedule order."""
    first_spans = schedule.filter(col("in_mix") & (col("start") == 0))
    positions = prepare_lookup(
        first_spans.groupBy("doc_id").agg(
            F.min(struct("slot", "offset")).alias("place")
        )
    )
    selected = docs.select("doc_id", struct("*").alias("row")).join(positions, "doc_id")
    return selected.orderBy("place.slot", "place.offset").select("row.*")


def _is_source_in(names: list[str]) -> Column:
    return coalesce(col("source").isin(names), lit(False))


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _build_weighted_streams(stream_docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each stream (``line``) with its row count (``rows``), total size (``supply``) and ``weight``."""
    weight_pairs = [
        *((name, float(weight)) for name, weight in mixture.weights.items()),
        (None, float(mixture.other)),
    ]
    names, weights = (lit(list(values)) for values in zip(*weight_pairs))
    zipped = arrays_zip(names.cast("array<string>"), weights)
    source_weights = (
        stream_docs.sparkSession.range(0, 1, 1, 1)
        .select(inline(zipped))
        .toDF("source", "weight")
    )
    if mixture.others is not None:
        source_weights = source_weights.filter(col("source").isNotNull()).union(
            mixture.others.select("source", "weight")
        )
    streams = stream_docs.groupBy("line").agg(
        count("*").alias("rows"), F.sum("size").alias("supply")
    )
    return streams.join(
        source_weights.select(struct("source").alias("line"), "weight"), "line", "left"
    ).fillna(0.0, "weight")


def _assign_lanes(
    streams: DataFrame, max_dedicated: int
) -> tuple[DataFrame, list[int], bool]:
    """Return the streams with a ``lane`` and normalized weights, the lane shares, and whether the last lane is shared.

    The top ``max_dedicated`` streams by weight get a dedicated lane, unless that would leave a lane with so little
    weight that its lookback is too long. Zero-weight streams get no lane.
    """
    weight = col("weight")
    streams, metrics = materialize_with_metrics(
        streams, total=F.sum(weight), weighted=count_if(weight > 0)
    )
    total = metrics["total"] or 1
    order = [weight.desc(), col("line")]
    dedicated = (
        streams.filter(weight > 0)
        .orderBy(*order)
        .limit(max_dedicated)
        .select("line.source", "weight")
        .collect()
    )
    while dedicated:
        remaining_weight = (
            total - sum(stream["weight"] for stream in dedicated)
            if metrics["weighted"] > len(dedicated)
            else total
        )
        if min(
            remaining_weight, dedicated[-1]["weight"]
        ) * _WEIGHT_RESOLUTION >= total * (1 - 1e-9):
            break
        dedicated.pop()
    dedicated.sort(key=lambda stream: (stream["source"] is not None, stream["source"]))
    sources = lit([stream["source"] for stream in dedicated]).cast("array<string>")
    position = array_position(
        transform(sources, lambda source: struct(source.alias("source"))), col("line")
    )
    assigned = streams.withColumn(
        "lane",
        when(position > 0, position - 1).when(weight > 0, len(dedicated)).cast("int"),
    )
    has_shared_lane = metrics["weighted"] > len(dedicated)
    shared_weight = 0.0
    if has_shared_lane:
        shared_streams = assigned.filter(col("lane") == len(dedicated))
        shared_weight = shared_streams.agg(F.sum(weight)).first()[0]
        split_paths = _build_split_paths(
            add_row_numbers(shared_streams, order, "rank"),
            metrics["weighted"] - len(dedicated),
            shared_weight,
        )
        assigned = assigned.join(split_paths, "line", "left")
    shares = _to_integer_shares(
        [*(stream["weight"] for stream in dedicated), shared_weight]
    )
    return (
        prepare_lookup(assigned.withColumn("weight", weight / total)),
        shares,
        has_shared_lane,
    )


def _build_split_paths(
    streams: DataFrame, num_streams: int, total_weight: float
) -> DataFrame:
    """Return each stream's leaf-to-root path of splits as ``forks``.

    Each split holds the stream's ``side``, that side's share (``own``) and the total share of ``both`` sides.
    """
    share = greatest(
        F.round(col("weight") / total_weight * _FINE_WEIGHT_RESOLUTION).cast("long"),
        lit(1),
    )
    levels = explode(sequence(lit(0), lit(num_streams.bit_length() - 1)))
    nodes = streams.select(
        "line", "rank", share.alias("share"), levels.alias("level")
    ).withColumns(
        {
            "fork": expr("shiftright(rank, level + 1)"),
            "side": expr("shiftright(rank, level) % 2"),
        }
    )
    split_totals = nodes.groupBy("level", "fork").agg(
        F.sum("share").alias("both"), expr("sum(share * side) AS second")
    )
    side_share = when(col("side") == 1, col("second")).otherwise(
        col("both") - col("second")
    )
    path = sort_array(
        collect_list(struct("level", "side", side_share.alias("own"), "both"))
    )
    return (
        nodes.join(prepare_lookup(split_totals), ["level", "fork"])
        .groupBy("line")
        .agg(path.alias("forks"))
    )


def _parent_turn(turn: Column, fork: Column) -> Column:
    """Map a turn on one side of a split to the parent's turn. Rounding keeps each side within half a block of target."""
    return _integer_divide(
        (2 * turn + 1).cast(_WIDE_DECIMAL) * fork["both"] - 1 + fork["side"],
        2 * fork["own"],
    )


def _to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert ``weights`` to proportional integers. A positive weight is never rounded to zero."""
    total = sum(weights) or 1
    ratios = [
        Fraction(weight / total).limit_denominator(_WEIGHT_RESOLUTION)
        for weight in weights
    ]
    period = math.lcm(*(ratio.denominator for ratio in ratios))
    is_exact = all(
        math.isclose(ratio * total, weight, rel_tol=1e-14)
        for ratio, weight in zip(ratios, weights)
    )
    if period <= _WEIGHT_RESOLUTION and is_exact:
        return [int(ratio * period) for ratio in ratios]
    return [
        max(round(weight / total * _FINE_WEIGHT_RESOLUTION), int(weight > 0))
        for weight in weights
    ]


def _assign_slots(turns: DataFrame, shares: list[int]) -> DataFrame:
    """Add the ``release``, ``deadline`` and ``slot`` columns for each ``turn`` of a ``lane``."""
    period = max(sum(shares), 1)
    turn = col("turn").cast(_WIDE_DECIMAL)
    share = get(lit(shares), "lane")
    window_cols = {
        "release": _integer_divide(turn * period, share),
        "deadline": _integer_divide((turn + 1) * period + share - 1, share),
    }
    windowed = settle(turns.withColumns(window_cols))
    lookback = -(-period // min(filter(None, shares), default=1))
    segment_length = max(lookback, _SEGMENT_SLOTS)
    segments = windowed.select(
        explode(
            expr(
                f"sequence(release div {segment_length}, (deadline - 1) div {segment_length})"
            )
        ).alias("leg")
    )
    # Segment rows are tiny but expensive to process, so set the partition count explicitly instead of by data size.
    repartitioned = segments.distinct().repartition(
        turns.sparkSession.sparkContext.defaultParallelism, "leg"
    )
    return windowed.join(
        prepare_lookup(
            _schedule_segments(repartitioned, shares, segment_length, lookback)
        ),
        ["lane", "turn"],
        "left",
    )


def _schedule_segments(
    segments: DataFrame, shares: list[int], segment_length: int, lookback: int
) -> DataFrame:
    """Run earliest-deadline-first scheduling on each segment, returning the ``lane`` and ``turn`` for every ``slot``.

    A lane's credit increases by its share every slot, and a block costs the sum of all shares. Any block that may
    still be pending at the start of a segment was released at most ``lookback`` slots earlier. A warm-up run over
    those slots, ignoring older blocks, schedules the correct blocks plus some excess: those with the latest deadlines.
    """
    period = max(sum(shares), 1)
    lane_shares = lit(shares).cast("array<long>")

    def make_state(credits: Column, order: Column) -> Column:
        return struct(credits.alias("credits"), order.alias("order"))

    def make_block(credit: Column, lane: Column) -> Column:
        due_in = _integer_divide(
            period - credit + lane_shares[lane] - 1, lane_shares[lane]
        )
        return struct(
            due_in.alias("due_in"), lane.alias("lane"), credit.alias("credit")
        )

    def fill_slot(state: Column, _: Column) -> Column:
        def next_block(credit: Column, lane: Column) -> Column:
            return when(credit + lane_shares[lane] > 0, make_block(credit, lane))

        def advance_state(selected: Column) -> Column:
            def update_credit(credit: Column, lane: Column) -> Column:
                return (
                    credit
                    + lane_shares[lane]
                    - when(lane == selected["lane"], period).otherwise(0)
                )

            return make_state(
                transform(state["credits"], update_credit),
                array_append(state["order"], selected),
            )

        return bind(array_min(transform(state["credits"], next_block)), advance_state)

    def run_scheduler(credits: Column, num_slots: int) -> Column:
        def fill_chunk(state: Column, size: Column) -> Column:
            # Appending copies the array, so accumulate blocks in small chunks and then concatenate them.
            chunk = aggregate(
                array_repeat(lit(0), size),
                make_state(state["credits"], no_blocks),
                fill_slot,
            )
            return bind(
                chunk,
                lambda result: make_state(
                    result["credits"], concat(state["order"], result["order"])
                ),
            )

        no_blocks = array().cast("array<struct<due_in:long,lane:int,credit:long>>")
        chunk_sizes = lit(
            [
                min(_STRETCH, num_slots - offset)
                for offset in range(0, num_slots, _STRETCH)
            ]
        )
        return aggregate(chunk_sizes, make_state(credits, no_blocks), fill_chunk)

    def roll_back_excess(credits: Column) -> Column:
        def restore_credits(lanes: Column) -> Column:
            return transform(
                credits,
                lambda credit, lane: credit
                + array_contains(lanes, lane).cast("long") * period,
            )

        early_blocks = transform(
            credits,
            lambda credit, lane: when(credit < 0, make_block(credit + period, lane)),
        )
        num_excess = _integer_divide(
            -aggregate(credits, lit(0).cast("long"), lambda acc, x: acc + x), period
        )
        return bind(
            F.slice(
                sort_array(early_blocks, asc=False)["lane"], 1, num_excess.cast("int")
            ),
            restore_credits,
        )

    first_slot = col("leg") * segment_length
    warmup_credits = transform(
        lane_shares,
        lambda share: -pmod(
            (lookback - first_slot).cast(_WIDE_DECIMAL) * share, period
        ).cast("long"),
    )
    recovered_credits = bind(
        run_scheduler(warmup_credits, lookback)["credits"], roll_back_excess
    )
    initial_credits = when(first_slot > 0, recovered_credits).otherwise(
        lit([0] * len(shares)).cast("array<long>")
    )
    scheduled = segments.select(
        "leg",
        posexplode(run_scheduler(initial_credits, segment_length)["order"]).alias(
            "phase", "it"
        ),
    )
    slot = first_slot + col("phase")
    lane = col("it.lane")
    turn = _integer_divide(
        slot.cast(_WIDE_DECIMAL) * lane_shares[lane] - col("it.credit"), period
    )
    return scheduled.select(lane, turn.alias("turn"), slot.alias("slot"))


def _with_stream_offsets(stream_docs: DataFrame, seed: int) -> DataFrame:
    """Add ``before``, the total size of the preceding documents in the same stream (``line``).

    Each stream is hashed into buckets of a few thousand documents, based on its ``rows`` count. Prefix sums are
    computed within each bucket and across bucket totals, so no single task processes all of a large source.
    """
    num_buckets = expr(f"rows div {_BUCKET_ROWS} + 1")
    bucketed = stream_docs.withColumn("draw", xxhash64("doc_id", lit(seed))).withColumn(
        "bucket", pmod("draw", num_buckets)
    )

    def exclusive_prefix_sum(window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    totals = bucketed.groupBy("line", "bucket").agg(F.sum("size").alias("size"))
    bucket_offsets = totals.select(
        "line",
        "bucket",
        exclusive_prefix_sum(Window.partitionBy("line").orderBy("bucket")).alias(
            "base"
        ),
    )
    local_offset = exclusive_prefix_sum(
        Window.partitionBy("line", "bucket").orderBy("draw", "doc_id", "source", "size")
    )
    with_offsets = bucketed.withColumn("within", local_offset).join(
        prepare_lookup(bucket_offsets), ["line", "bucket"]
    )
    return with_offsets.select(
        "doc_id",
        "source",
        "size",
        "line",
        (col("base") + col("within")).alias("before"),
    )
