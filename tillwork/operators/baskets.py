"""Exact top-k item co-occurrence for baskets of any size.

Enumerating a basket's pairs is quadratic in its size, so a single very large basket would
dominate the job. Here each pair is generated at most once per basket, large baskets are split
into tiles that are distributed across tasks, and the following pairs are pruned:

* Pairs with an item that appears in only one basket, since they cannot co-occur twice.
* Pairs from the largest basket. Each item gets a bitmask of the largest baskets that contain it,
  and two items' co-occurrence count in those baskets is the number of bits they share.
* Pairs from the other masked baskets that cannot win a tiebreak. This prunes nearly all pairs
  when a few large baskets overlap, but few when many large baskets contain different items.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.operators.lookup import lookup
from tillwork.operators.ranking import top_k
from tillwork.session import shuffle_partitions
from tillwork.sources.scratch import materialize

TILE_SIZE = 128
# The most baskets that fit in a BIGINT bitmask with headroom for shifts.
MAX_MASKED_BASKETS = 62


def top_cooccurring_items(
    df: DataFrame, basket_col: str, item_col: str, k: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return each item's top `k` co-occurring items, requiring at least two shared baskets.

    The output has `item_col`, `place`, `partner`, `shared` and `lift`, the ratio of observed to
    expected co-occurrence under independence. Ties are broken by ascending partner.
    """
    basket_items = df.select(
        F.col(basket_col).alias("basket"), F.col(item_col).alias("item")
    ).dropna()
    basket_items = materialize(basket_items.distinct(), "baskets")
    support = basket_items.groupBy("item").agg(F.count("*").alias("support"))
    support = materialize(support.filter(F.col("support") >= 2), "support")
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    oversized = basket_sizes.filter(F.col("size") > tile)
    largest_baskets = (
        oversized.orderBy(F.desc("size"), "basket")
        .limit(MAX_MASKED_BASKETS + 1)
        .collect()
    )
    masked_ids = [row.basket for row in largest_baskets[:MAX_MASKED_BASKETS]]

    frequent_items = lookup(basket_items, support, "item", how="left_semi")
    unmasked = frequent_items.filter(~F.col("basket").isin(masked_ids)).toDF(
        "basket", "member"
    )
    if len(largest_baskets) > MAX_MASKED_BASKETS:
        pairs = tiled_pairs(unmasked.withColumn("leads", F.lit(True)), tile)
    else:
        baskets = unmasked.groupBy("basket").agg(
            F.collect_list("member").alias("members")
        )
        pairs = _generate_pairs(baskets.withColumn("facing", F.lit(None)))
    pairs = pairs.groupBy(*_canonical_pair("one", "other")).agg(
        F.count("*").alias("shared")
    )
    if masked_ids:
        pairs = _add_masked_baskets(
            pairs,
            _build_basket_bitmasks(frequent_items, masked_ids),
            len(masked_ids),
            k,
            tile,
        )

    both_directions = F.array(
        F.struct("item", "partner"),
        F.struct(F.col("partner").alias("item"), F.col("item").alias("partner")),
    )
    frequent_pairs = pairs.filter(F.col("shared") >= 2).select(
        F.inline(both_directions), "shared"
    )
    top_pairs = top_k(frequent_pairs, ["item"], [F.desc("shared"), F.asc("partner")], k)
    top_pairs = lookup(
        lookup(top_pairs, support, "item"),
        support.toDF("partner", "_theirs"),
        "partner",
    )
    basket_count = basket_sizes.agg(F.count("*").cast("double")).scalar()
    lift = (
        F.col("shared")
        * basket_count
        / (F.col("support").cast("double") * F.col("_theirs"))
    )
    return top_pairs.select(
        F.col("item").alias(item_col), "place", "partner", "shared", lift.alias("lift")
    )


def tiled_pairs(members: DataFrame, tile: int) -> DataFrame:
    """Generate each `basket`'s `member` pairs (`one`, `other`) where at least one has `leads` set.

    Members are hashed into blocks of about `tile` rows, with leader blocks numbered first. Each
    block is paired with every earlier leader block, and each leader block also with itself.
    """
    is_leader, block = F.col("leads"), F.col("block")
    block_counts = members.groupBy("basket").agg(
        F.ceil(F.count_if(is_leader) / tile).alias("front"),
        F.ceil(F.count_if(~is_leader) / tile).alias("back"),
    )
    member_hash = F.xxhash64("member")
    num_lead_blocks = F.col("front")
    block_id = F.when(is_leader, F.pmod(member_hash, num_lead_blocks)).otherwise(
        num_lead_blocks + F.pmod(member_hash, "back")
    )
    blocks = (
        lookup(members, block_counts, "basket")
        .groupBy("basket", "front", block_id.alias("block"))
        .agg(F.collect_list("member").alias("members"))
    )
    paired_block_id = F.explode(
        F.sequence(F.lit(0), F.least(block, num_lead_blocks - 1))
    )
    lead_blocks = blocks.select(
        "basket", block.alias("met"), F.col("members").alias("facing")
    )
    tiles = blocks.withColumn("met", paired_block_id).join(
        lead_blocks, ["basket", "met"]
    )
    tiles = tiles.withColumn("facing", F.when(block != F.col("met"), F.col("facing")))
    num_partitions = shuffle_partitions(members.sparkSession)
    return _generate_pairs(tiles.repartition(num_partitions, "basket", "block", "met"))


def _generate_pairs(tiles: DataFrame) -> DataFrame:
    """Pair each of `members` with all of `facing`, or with all earlier members if it is null."""
    partners = F.coalesce("facing", F.slice("members", 1, F.col("place")))
    exploded = tiles.select("*", F.posexplode("members").alias("place", "one"))
    return exploded.select("basket", "one", F.explode(partners).alias("other"))


def _canonical_pair(left_col: str, right_col: str) -> tuple[Column, Column]:
    return F.least(left_col, right_col).alias("item"), F.greatest(
        left_col, right_col
    ).alias("partner")


def _build_basket_bitmasks(basket_items: DataFrame, basket_ids: list) -> DataFrame:
    """Build each item's membership bitmask over `basket_ids`, largest basket in the lowest bit."""
    bit_index = F.array_position(F.lit(basket_ids), F.col("basket")).cast("int") - 1
    bit_flag = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    masked_items = basket_items.filter(F.col("basket").isin(basket_ids))
    return materialize(
        masked_items.groupBy("item").agg(F.bit_or(bit_flag).alias("mask")), "masks"
    )


def _add_masked_baskets(
    pairs: DataFrame, masks: DataFrame, num_bits: int, k: int, tile: int
) -> DataFrame:
    """Add counts from the masked baskets, plus pairs that could reach the top `k` on those alone.

    A pair is generated in the smallest masked basket its items share. It needs a second, larger
    basket in common, so the largest basket yields no candidates. Partners that belong to the same
    larger baskets tie, so only the `k + 1` with the lowest IDs (the leaders) can rank.
    """
    larger_baskets_mask = (
        F.call_function("shiftleft", F.lit(1).cast("long"), F.col("basket")) - 1
    )
    members = (
        masks.withColumn("basket", F.explode(F.lit(list(range(num_bits)))))
        .withColumn("larger", F.col("mask").bitwiseAND(larger_baskets_mask))
        .filter((F.getbit("mask", "basket") == 1) & (F.col("larger") != 0))
    )
    leaders = top_k(members, ["basket", "larger"], [F.asc("item")], k + 1)
    members = members.join(leaders, members.columns, "left").select(
        "basket",
        F.struct("item", "mask").alias("member"),
        F.isnotnull("place").alias("leads"),
    )
    shared_mask = F.col("one.mask").bitwiseAND(F.col("other.mask"))
    is_smallest_shared = (
        F.call_function("shiftright", shared_mask, F.col("basket")) == 1
    )
    candidates = (
        tiled_pairs(materialize(members, "seats"), tile)
        .filter(is_smallest_shared & (F.bit_count(shared_mask) >= 2))
        .select(*_canonical_pair("one.item", "other.item"), F.lit(0))
    )
    pairs = (
        pairs.union(candidates)
        .groupBy("item", "partner")
        .agg(F.sum("shared").alias("shared"))
    )
    pairs = lookup(
        lookup(pairs, masks, "item"), masks.toDF("partner", "their_mask"), "partner"
    )
    masked_count = F.coalesce(
        F.bit_count(F.col("mask").bitwiseAND(F.col("their_mask"))), F.lit(0)
    )
    return pairs.select(
        "item", "partner", (F.col("shared") + masked_count).alias("shared")
    )
