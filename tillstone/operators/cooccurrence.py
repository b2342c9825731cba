"""Exact top-k item co-occurrence, ranked by the number of shared baskets.

A self-join on basket would produce a row for every item pair in every basket, and a guest
account's basket may contain the whole catalogue. To avoid this:

* The largest baskets are encoded as a bitset on each item (the "unopened" baskets). The number
  that two items share is the size of their bitset intersection. Items with identical bitsets are
  matched as a group.
* All other ("opened") baskets are shuffled to their items as chunked arrays. Co-occurrences are
  counted per item, and only the top partners are emitted.
* An item with too many arrays for one task is split into parts. Each part emits a partial count
  per distinct partner, and Spark sums these counts.
"""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstone.operators import tallies
from tillstone.operators.joins import lookup_join
from tillstone.operators.ordering import with_rank
from tillstone.operators.versions import top_per_group
from tillstone.runtime import create_local_dataframe, get_shuffle_partitions
from tillstone.scratch import materialize

_WORD_BITS = 64
_MAX_BITSET_BASKETS = 4096
_EARLY_CHUNKS = 4
# Approximate cost of comparing one bitset word, relative to counting one item.
_BITSET_WORD_COST = 0.1


def find_top_cooccurrences(
    basket_items: DataFrame,
    count: int,
    min_shared: int,
    unopened: int | None = None,
    chunk_size: int = 1024,
    part_size: int = 2**22,
) -> DataFrame:
    """Return each item's top ``count`` partners by shared baskets, breaking ties by partner.

    Args:
        basket_items: Rows of non-null ``basket`` and ``item``. Duplicates are ignored.
        min_shared: Minimum number of baskets that two items must share to be partners.
        unopened: Number of largest baskets to encode in bitsets. Defaults to the number with the
            lowest estimated cost. Affects performance only.
        chunk_size: Approximate number of items per shuffled array. Affects performance only.
        part_size: Approximate number of values aggregated at once. Affects performance only.

    Returns:
        ``item``, ``rank``, ``partner`` and ``shared``, with basket counts for the item
        (``item_baskets``), the partner (``partner_baskets``) and the whole input (``all_baskets``).
    """
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    baskets = materialize(
        basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    )
    largest_baskets = baskets.orderBy(F.desc("size"), "basket").take(
        _MAX_BITSET_BASKETS
    )
    if unopened is None:
        sum_of_squares = baskets.select(F.sum(F.col("size") ** 2)).scalar()
        stats = (
            basket_items.agg(F.approx_count_distinct("item"))
            .select("*", sum_of_squares)
            .first()
        )
        unopened = choose_bitset_basket_count(
            [row.size for row in largest_baskets], *stats, count
        )
    bit_positions = [
        (row.basket, bit) for bit, row in enumerate(largest_baskets[:unopened])
    ]
    bits_df = create_local_dataframe(
        basket_items.sparkSession,
        bit_positions,
        f"basket {baskets.dtypes[0][1]}, bit int",
    )
    with_sizes = _with_basket_sizes(
        basket_items, baskets.join(bits_df, "basket", "left"), chunk_size
    )
    items = materialize(
        _encode_items(with_sizes, min_shared, len(bit_positions), part_size)
    )

    chunks = _partition_chunks_by_item(
        with_sizes.filter(F.isnull("bit")), items, len(bit_positions), chunk_size
    )
    partial_counts = chunks.mapInArrow(
        partial(tallies.tally_arrays, count, min_shared, part_size),
        "code bigint, other bigint, in_opened bigint, in_unopened bigint",
    )
    if len(bit_positions) >= min_shared:
        partial_counts = partial_counts.unionByName(
            _find_bitset_candidates(items, count, min_shared, chunk_size)
        )
    pair_counts = (
        partial_counts.groupBy("code", "other")
        .agg((F.sum("in_opened") + F.max("in_unopened")).alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )
    top_pairs = top_per_group(
        pair_counts, ["code"], [F.desc("shared"), F.asc("other")], count, "rank"
    )
    item_lookup = items.select("code", "item", F.col("baskets").alias("item_baskets"))
    partner_lookup = item_lookup.toDF("other", "partner", "partner_baskets")
    total_baskets = baskets.select(F.count("*")).scalar().alias("all_baskets")
    return lookup_join(
        top_pairs.join(item_lookup, "code"), partner_lookup, "other"
    ).select(
        "item",
        "rank",
        "partner",
        "shared",
        "item_baskets",
        "partner_baskets",
        total_baskets,
    )


def choose_bitset_basket_count(
    sizes: list[int], num_items: int, sum_of_squares: float | None, count: int
) -> int:
    """Return the lowest-cost number of baskets to encode in bitsets, given descending ``sizes``.

    Processing a basket as arrays costs its size squared. Encoding it costs one bit per item, and
    may increase the number of distinct bitsets, all of which must be compared pairwise.
    """
    array_cost, num_bitsets = sum_of_squares or 0, 1
    costs = [array_cost]
    for num_bits, size in enumerate(sizes, 1):
        array_cost -= size**2
        num_bitsets = min(
            num_items, 2 * num_bitsets, num_bitsets + min(size, abs(num_items - size))
        )
        num_words = ceil(num_bits / _WORD_BITS)
        match_cost = (
            num_bitsets
            * min(num_items, num_bitsets * (count + 1))
            * num_words
            * _BITSET_WORD_COST
        )
        costs.append(array_cost * (1 + num_words) + match_cost)
    return costs.index(min(costs))


def _with_basket_sizes(
    basket_items: DataFrame, baskets: DataFrame, chunk_size: int
) -> DataFrame:
    """Add each basket's ``bit`` and ``size``, estimating sizes of single-chunk, non-bitset baskets.

    Sizes are only used to partition the work, so only the few large baskets are joined. This avoids
    shuffling ``basket_items`` as long as Spark can broadcast those baskets.
    """
    size = F.col("size")
    is_large = F.isnotnull("bit") | (size > chunk_size)
    typical_size = (
        baskets.filter(~is_large).agg(F.sum(size**2) / F.sum(size)).first()[0] or 1
    )
    large_baskets = materialize(baskets.filter(is_large))
    return lookup_join(basket_items, large_baskets, "basket").fillna(
        {"size": ceil(typical_size)}
    )


def _encode_items(
    basket_items: DataFrame, min_shared: int, unopened: int, part_size: int
) -> DataFrame:
    """Encode items in at least ``min_shared`` baskets with ``bits`` and an ordinal ``code``."""
    bit_mask = F.expr(f"shiftleft(1L, bit % {_WORD_BITS})")
    words = [
        F.bit_or(
            F.when(
                F.floor(F.col("bit") / _WORD_BITS) == word_index, bit_mask
            ).otherwise(0)
        )
        for word_index in range(ceil(unopened / _WORD_BITS))
    ]
    num_values = F.sum(F.when(F.isnull("bit"), F.col("size")).otherwise(0)) * (
        1 + len(words)
    )
    frequent_items = (
        basket_items.groupBy("item")
        .agg(
            F.count("*").alias("baskets"),
            F.count("bit").alias("unopened"),
            F.array(*words).cast("array<bigint>").alias("bits"),
            F.ceil(num_values / part_size).alias("parts"),
        )
        .filter(F.col("baskets") >= min_shared)
    )
    return with_rank(frequent_items, [F.col("item")], "code")


def _find_bitset_candidates(
    items: DataFrame, count: int, min_shared: int, chunk_size: int
) -> DataFrame:
    """Find each item's top partners using only the bitset-encoded baskets.

    Only these partners can reach the top ``count`` without sharing a non-bitset basket. Each
    distinct bitset is queried once, through a representative item. Only its first ``count + 1``
    items are candidates, because ties are broken by lowest code.
    """
    eligible = items.filter(F.col("unopened") >= min_shared).select(
        "code", "bits", "unopened"
    )
    candidates = materialize(
        top_per_group(eligible, ["bits"], [F.asc("code")], count + 1, "place")
    )
    queries = candidates.filter(F.col("place") == 1)
    match = partial(
        _match, count=count + 1, min_shared=min_shared, chunk_size=chunk_size
    )

    # Stop early for queries with enough supersets among the lowest codes: they cannot improve.
    first_pass = materialize(
        match(queries, candidates.orderBy("code").limit(_EARLY_CHUNKS * chunk_size))
    )
    is_optimal = (F.col("rank") > count) & (F.col("in_unopened") == F.col("unopened"))
    resolved_bitsets = first_pass.filter(is_optimal).select("bits")
    second_pass = match(queries.join(resolved_bitsets, "bits", "left_anti"), candidates)
    matches = first_pass.join(resolved_bitsets, "bits", "left_semi").unionByName(
        second_pass
    )

    partners = lookup_join(
        eligible, matches.select("bits", "other", "in_unopened"), "bits", "inner"
    )
    return partners.filter(F.col("code") != F.col("other")).select(
        "code", "other", F.lit(0).alias("in_opened"), "in_unopened"
    )


def _match(
    askers: DataFrame, offers: DataFrame, count: int, min_shared: int, chunk_size: int
) -> DataFrame:
    """Return the top ``count`` candidates (``offers``) per query (``askers``) by bitset overlap.

    Both sides are split into chunks, and each query chunk is compared with each candidate chunk.
    """

    def split_into_chunks(df: DataFrame, output_column: str) -> tuple[DataFrame, int]:
        num_chunks = max(1, ceil(df.count() / chunk_size))
        chunk_id = F.pmod(F.hash("code"), F.lit(num_chunks)).alias("chunk")
        members = F.sort_array(F.collect_list(F.struct("code", "bits")))
        return df.groupBy(chunk_id).agg(members.alias(output_column)), num_chunks

    (query_chunks, _), (candidate_chunks, num_chunks) = split_into_chunks(
        askers, "askers"
    ), split_into_chunks(offers, "offers")
    matches = (
        query_chunks.withColumn(
            "chunk", F.explode(F.sequence(F.lit(0), F.lit(num_chunks - 1)))
        )
        .join(candidate_chunks, "chunk")
        .repartition(get_shuffle_partitions(askers.sparkSession))
        .mapInArrow(
            partial(tallies.match_bits, count, min_shared),
            "code bigint, other bigint, in_unopened bigint",
        )
    )
    order_by = [F.desc("in_unopened"), F.asc("other")]
    return top_per_group(matches, ["code"], order_by, count, "rank").join(
        askers, "code"
    )


def _partition_chunks_by_item(
    basket_items: DataFrame, items: DataFrame, unopened: int, chunk_size: int
) -> DataFrame:
    """Return one row per item and basket chunk, partitioned and sorted by ``code`` and ``part``."""
    # Set the partition count explicitly: Spark cannot predict how much these rows expand and would
    # otherwise coalesce the partitions.
    num_partitions = get_shuffle_partitions(items.sparkSession)
    num_chunks = F.ceil(F.col("size") / chunk_size)
    step = F.col("step")
    item_chunk = F.pmod(F.xxhash64("code"), num_chunks)

    # Generate all chunk pairs in a basket. Positive steps send an item to other chunks, and
    # negative steps receive other chunks. Step 0 does both, and is all a single-chunk basket needs.
    chunk_keys = {
        "to_chunk": F.pmod(item_chunk + F.greatest(step, F.lit(0)), num_chunks),
        "chunk": F.pmod(item_chunk + F.least(step, F.lit(0)), num_chunks),
    }
    receivers = F.collect_list(F.when(step <= 0, F.struct("code", "parts", "bits")))

    # The arrays dominate shuffle size, so use narrow integer types where possible and sort equal
    # bitsets together for better compression.
    bits = (
        F.col("bits").cast(f"array<{_choose_integer_type(2**unopened)}>").alias("bits")
    )
    code = F.col("code").cast(_choose_integer_type(items.count())).alias("code")
    payload = F.sort_array(F.collect_list(F.when(step >= 0, F.struct(bits, code))))
    payload_columns = F.col("sent.code").alias("others"), F.flatten("sent.bits").alias(
        "other_bits"
    )
    return (
        lookup_join(basket_items, items, "item", "inner")
        .withColumn("step", F.explode(F.sequence(1 - num_chunks, num_chunks - 1)))
        .withColumns(chunk_keys)
        .repartition(num_partitions, "basket", *chunk_keys)
        .groupBy("basket", *chunk_keys)
        .agg(receivers.alias("members"), payload.alias("sent"))
        .select(
            F.xxhash64("basket", "chunk").alias("part"), *payload_columns, "members"
        )
        .select("part", "others", "other_bits", F.inline("members"))
        .withColumn("part", F.pmod("part", "parts"))
        .repartition(num_partitions, "code", "part")
        .sortWithinPartitions("code", "part")
    )


def _choose_integer_type(upper_bound: int) -> str:
    """Return an integer SQL type that can hold values in ``[0, upper_bound)``."""
    return "int" if upper_bound <= 2**31 else "bigint"
