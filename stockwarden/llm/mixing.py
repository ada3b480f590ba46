"""Mix sources to target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks, and the mix is a sequence of slots of one block each.
Block j of a source with weight w is released at slot floor(j / w) and is due before slot
ceil((j + 1) / w). Each slot takes the released block with the earliest deadline. No block misses
its deadline, so after any t slots every source is less than one block away from w * t.

With integer shares the schedule is periodic. One period is computed from the weights alone, and
each document's slot is then derived arithmetically.

Any number of tempered sources may have too little weight for their own lane (scheduling queue) in
that period. They are pooled into one lane with their combined weight, whose blocks are filled one
document at a time, ordered by per-source deadlines. This keeps a single-document source from
occupying a whole slot.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from heapq import heappop, heappush

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    get,
    least,
    lit,
    log1p,
    nullifzero,
    posexplode,
    row_number,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from stockwarden.llm.documents import (
    nested_literal,
    document_key,
    get_shuffle_partitions,
)
from stockwarden.sources.scratch import materialize

BLOCK_SIZE = 8

# Limits weight resolution: weights that need a longer period are rounded down to fit this one.
MAX_PERIOD = 20_000

_SLICES_PER_TASK = 8


@dataclass(frozen=True)
class Tempering:
    """Temperature sampling parameters. A source's quota is min(size, level * size ** exponent)."""

    level: float
    exponent: float

    def quota(self, size: Column) -> Column:
        """Return the target document count for a source of the given size."""
        return least(size, self.level * size**self.exponent)


@dataclass(frozen=True)
class MixTargets:
    """Relative weights by source; the None key refers to the null source.

    Unlisted sources share the `rest` weight. It is split by quota if `tempering` is set; otherwise
    they are treated as a single source.
    """

    weights: Mapping[str | None, float]
    rest: float = 0.0
    tempering: Tempering | None = None


def schedule_mix(
    docs: DataFrame,
    targets: MixTargets,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
    carried: Sequence[str] = ("doc_id", "source"),
) -> DataFrame:
    """Assign each document a position in the mix by `source`. Weights apply to document counts.

    Returns `document`, a struct of the `carried` columns, with `target_weight`, `block`, `release`,
    `deadline`, `slot`, `position` and `selected`. The mix ends at the first slot whose source is
    exhausted, so nothing is repeated and later documents are not `selected`. A source's last block
    may be partial. The weight of empty sources is redistributed. Zero-weight documents have null
    schedule values and are not selected. Deadline ties go to the source listed first. Rows with
    null or duplicate ids or texts are scheduled like any other. Empty input returns no rows.

    Tempered sources that share `rest` each have their own `target_weight`, and the `block`,
    `release` and `deadline` of the shared block. If their combined weight is less than one slot per
    period, they still get one, which stays empty once they are exhausted.
    """
    if block_size < 1:
        raise ValueError("A block holds at least one document.")
    randomised = _assign_random_draws(docs, list(targets.weights), seed, carried)
    is_pooled = targets.tempering is not None and targets.rest > 0
    if is_pooled:
        in_pool = col("lane") == len(targets.weights)
        pool, pool_length = _assign_source_deadlines(
            randomised.filter(in_pool), targets.tempering, seed
        )
        randomised = randomised.filter(~in_pool).unionByName(pool)
    slice_counts = _slices(randomised, "lane")
    lane_sizes = dict(slice_counts.groupBy("lane").sum("count").collect())

    weights = [*targets.weights.values(), targets.rest]
    shares = to_integer_shares(
        [weight * (lane in lane_sizes) for lane, weight in enumerate(weights)]
    )
    can_end_mix = list(map(bool, shares))
    if is_pooled and len(targets.weights) in lane_sizes:
        shares[-1], lane_sizes[len(targets.weights)] = max(shares[-1], 1), pool_length
    period = sum(shares)
    slots_by_lane = schedule_pfair_period(shares)
    end_slots = (
        _slot(math.ceil(lane_sizes[lane] / block_size), slots, period)
        for lane, slots in enumerate(slots_by_lane)
        if can_end_mix[lane]
    )
    cutoff_slot = min(end_slots, default=0)

    lane_slots = get(nested_literal(slots_by_lane, "array<array<long>>"), col("lane"))
    blocks = _rank_within_key(
        randomised, slice_counts, "lane", ["due", "draw", "origin"]
    ).withColumns(
        {
            "share": nullifzero(F.size(lane_slots)),
            "block": expr(f"rank div {block_size}"),
        }
    )
    slot_offset = get(lane_slots, expr("int(block % share)"))
    return blocks.withColumn(
        "slot", expr(f"block div share * {period}") + slot_offset
    ).selectExpr(
        "document",
        f"coalesce(part * share / {max(period, 1)}, 0) AS target_weight",
        "block",
        f"block * {period} div share AS release",
        f"((block + 1) * {period} + share - 1) div share AS deadline",
        "slot",
        f"slot * {block_size} + rank % {block_size} AS position",
        f"coalesce(slot < {cutoff_slot}, false) AS selected",
    )


def mix_documents(
    docs: DataFrame, targets: MixTargets, block_size: int = BLOCK_SIZE, seed: int = 0
) -> DataFrame:
    """Return the documents selected by `schedule_mix`, with all columns, in training order."""
    selected = schedule_mix(docs, targets, block_size, seed, carried=["*"]).filter(
        "selected"
    )
    return selected.orderBy("position").select("document.*")


def compute_tempered_targets(
    docs: DataFrame,
    exponent: float = 0.5,
    budget: float = 0.8,
    min_share: float = 0.001,
) -> MixTargets:
    """Weight each source by its size to the power `exponent`, downweighting the largest.

    Quotas are computed for a mix of `budget` times the corpus and capped at each source's size, so
    a small source cannot end the mix early. Every source has its own quota. Only sources with at
    least `min_share` of the mix are listed by name, which bounds the list by 1 / `min_share`;
    `rest` is the sum of the others. Beyond that list, only histograms are collected to the driver,
    bounded by the number of distinct sizes: fewer than sqrt(2n) for n documents.
    """
    sources = docs.groupBy(col("source").cast("string").alias("source"))
    sizes = materialize(sources.agg(F.count("*").alias("size")))
    histogram = dict(sizes.groupBy("size").count().collect())
    target_count = budget * sum(size * count for size, count in histogram.items())
    tempering = Tempering(
        _solve_quota_level(histogram, exponent, target_count), exponent
    )

    quotas = sizes.select("source", tempering.quota(col("size")).alias("quota"))
    is_named = (col("quota") >= min_share * target_count) & (col("quota") > 0)
    named_quotas = sorted(
        quotas.filter(is_named).collect(),
        key=lambda row: (row.source is None, row.source),
    )
    return MixTargets(
        dict(named_quotas), _total_quota(quotas.filter(~is_named)), tempering
    )


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert weights to the smallest proportional integers, summing to at most `MAX_PERIOD`."""
    if not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("Weights must be finite and not negative.")
    total = sum(weights) or 1
    ratios = [
        Fraction(weight / total).limit_denominator(MAX_PERIOD**2) for weight in weights
    ]
    period = min(math.lcm(*(ratio.denominator for ratio in ratios)), MAX_PERIOD)
    return [int(ratio * period) for ratio in ratios]


def schedule_pfair_period(shares: Sequence[int]) -> list[list[int]]:
    """Return each lane's slots in one earliest-deadline-first period of sum(shares) slots."""
    period = sum(shares)
    slots_by_lane: list[list[int]] = [[] for _ in shares]
    release_heap = [(0, lane) for lane, share in enumerate(shares) if share]
    deadline_heap: list[tuple[int, int]] = []
    for slot in range(period):
        while release_heap and release_heap[0][0] <= slot:
            _, lane = heappop(release_heap)
            deadline = math.ceil((len(slots_by_lane[lane]) + 1) * period / shares[lane])
            heappush(deadline_heap, (deadline, lane))
        _, lane = heappop(deadline_heap)
        slots_by_lane[lane].append(slot)
        heappush(
            release_heap, (len(slots_by_lane[lane]) * period // shares[lane], lane)
        )
    return slots_by_lane


def _solve_quota_level(
    histogram: Mapping[int, int], exponent: float, target_count: float
) -> float:
    """Find the level at which quotas sum to `target_count`, given a histogram of source sizes."""
    level = 0.0
    remaining_weight = math.fsum(
        count * size**exponent for size, count in histogram.items()
    )
    for size in sorted(histogram, key=lambda size: (size / size**exponent, size)):
        level = target_count / remaining_weight
        if level * size**exponent < size:
            break
        target_count -= histogram[size] * size
        remaining_weight -= histogram[size] * size**exponent
    return level


def _total_quota(sources: DataFrame) -> float:
    """Sum `quota` deterministically, so that row order cannot affect floating-point rounding."""
    return math.fsum(
        quota * count for quota, count in sources.groupBy("quota").count().collect()
    )


def _slot(block: int, lane_slots: Sequence[int], period: int) -> int:
    full_periods, slot_index = divmod(block, len(lane_slots))
    return full_periods * period + lane_slots[slot_index]


def _assign_random_draws(
    docs: DataFrame, sources: Sequence[str | None], seed: int, carried: Sequence[str]
) -> DataFrame:
    """Assign each document its source's `lane`, a random sort key `draw`, and that key's `slice`.

    `origin` wraps the source in a non-null join key. `due` defaults to 0 and `part` (the fraction
    of the lane's weight) to 1, which treats the lane as a single source.
    """
    lane_columns = posexplode(nested_literal(sources, "array<string>")).alias(
        "lane", "name"
    )
    packed = docs.select(
        struct(*carried).alias("document"),
        col("source").cast("string").alias("source"),
        xxhash64(lit(seed), document_key()).alias("draw"),
    )
    lane_lookup = broadcast(docs.sparkSession.range(1).select(lane_columns))
    randomised = packed.join(lane_lookup, expr("source <=> name"), "left").select(
        "document",
        struct("source").alias("origin"),
        coalesce("lane", lit(len(sources))).alias("lane"),
        lit(0.0).alias("due"),
        lit(1.0).alias("part"),
        "draw",
    )
    return _slice_by_draw(randomised)


def _assign_source_deadlines(
    pool: DataFrame, tempering: Tempering, seed: int
) -> tuple[DataFrame, int]:
    """Set `due`, its `slice` and `part` from the quota of each document's source.

    Document r of a source with quota q is due between r / q and (r + 1) / q of the way through the
    mix. Sources of equal size are staggered evenly over that interval. If all were due at its end,
    the larger sources would be scheduled first and starve the smallest.

    Also returns the number of documents due before an exhausted source first misses a deadline.
    """
    slice_counts = _slices(pool, "origin")
    sources = slice_counts.groupBy("origin").agg(F.sum("count").alias("size"))
    source_columns = {
        "quota": tempering.quota(col("size")),
        "draw": xxhash64(lit(seed), "origin"),
    }
    sources = _slice_by_draw(sources.withColumns(source_columns))
    size_slices = _slices(sources, "size")
    peer_counts = broadcast(
        size_slices.groupBy("size").agg(F.sum("count").alias("peers"))
    )
    ranked_sources = _rank_within_key(
        sources, size_slices, "size", ["draw", "origin"]
    ).join(peer_counts, "size")
    source_rates = materialize(
        ranked_sources.selectExpr(
            "origin", "size", "quota", "(rank + 1) / peers AS phase"
        )
    )
    (cutoff,) = source_rates.selectExpr("min((size + phase) / quota)").first()
    due_count = least("size", ceil(lit(cutoff) * col("quota") - col("phase")))
    (pool_length,) = source_rates.select(zeroifnull(F.sum(due_count))).first()

    scheduled = _rank_within_key(
        pool, slice_counts.join(source_rates, "origin"), "origin", ["draw"]
    )
    deadline = expr("(rank + phase) / quota")
    slice_position = (
        log1p(deadline) * _SLICES_PER_TASK * get_shuffle_partitions(pool.sparkSession)
    )
    weight_fraction = col("quota") / _total_quota(source_rates)
    scheduled = scheduled.withColumns(
        {"due": deadline, "slice": floor(slice_position), "part": weight_fraction}
    )
    return scheduled.select(pool.columns), pool_length


def _slice_by_draw(df: DataFrame) -> DataFrame:
    slice_bits = (
        _SLICES_PER_TASK * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    return df.withColumn("slice", shiftright("draw", 64 - slice_bits))


def _slices(df: DataFrame, key: str) -> DataFrame:
    return materialize(df.groupBy(key, "slice").count())


def _rank_within_key(
    df: DataFrame, slice_counts: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a zero-based `rank` per `key`, limiting each window partition of `df` to one slice."""
    slice_offset = F.sum("count").over(Window.partitionBy(key).orderBy("slice")) - col(
        "count"
    )
    offsets = (
        slice_counts.withColumn("earlier", slice_offset)
        .drop("count")
        .hint("shuffle_hash")
    )
    rank_in_slice = row_number().over(
        Window.partitionBy(key, "slice").orderBy(*order_by)
    )
    return df.join(offsets, [key, "slice"]).withColumn(
        "rank", col("earlier") + rank_in_slice - 1
    )
