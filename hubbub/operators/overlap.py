"""An exact set-similarity join of channels by audience that avoids pairing all channels of a bot.

A self-join on author is quadratic in the author's reach (number of channels), and a bot is in nearly every
channel. Prefix filtering (Chaudhuri et al., 2006) prunes those pairs without losing results. Authors are
ordered by reach. A channel that needs n shared authors excludes up to n - 1 of its highest-reach authors from
its prefix; a qualifying pair still shares an author in both prefixes, and is found through that author. The
excluded authors (the suffix, in column ``aside``) are then looked up for each candidate pair to get exact counts.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_size,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from hubbub.operators.joins import skew_join, union_by_name
from hubbub.operators.ranking import top_k
from hubbub.scratch import written

# An author in at most this many channels adds only a bounded number of pairs for each of their rows.
ORDINARY_REACH = 32
# Maximum suffix length per channel. Any further high-reach authors stay in the prefix and are paired normally.
_MAX_SET_ASIDE = 256
_TILE_WIDTH = 256


def overlapping_channels(
    memberships: DataFrame,
    min_shared: int,
    min_similarity: Fraction = Fraction(0),
    ordinary_reach: int = ORDINARY_REACH,
    min_size: int = 0,
    paired_reach: float = math.inf,
) -> DataFrame:
    """Find channel pairs with at least ``min_shared`` common authors and ``min_similarity`` Jaccard similarity.

    ``memberships`` must have distinct, non-null (channel, author) rows, and is read several times.
    Only channels with at least ``min_size`` authors are considered. A pair may be omitted if all its shared
    authors are in more than ``paired_reach`` channels.
    Returns channel_a < channel_b, their audience sizes size_a and size_b, shared, and similarity.
    """

    def meets_thresholds(shared: Column, union_size: Column) -> Column:
        return (shared >= min_shared) & (
            shared * min_similarity.denominator >= union_size * min_similarity.numerator
        )

    def pair_qualifies(shared: Column) -> Column:
        return meets_thresholds(shared, col("size_a") + col("size_b") - shared)

    author_reach = (
        memberships.groupBy("author")
        .agg(count("*").alias("reach"))
        .filter(col("reach") > 1)
    )
    multi_channel_memberships = written(
        skew_join(memberships, author_reach, ["author"])
    )

    high_reach_memberships = multi_channel_memberships.filter(
        col("reach") > ordinary_reach
    )
    suffix_candidates = (
        top_k(
            high_reach_memberships,
            ["channel"],
            [desc("reach"), desc("author")],
            _MAX_SET_ASIDE,
        )
        .groupBy("channel")
        .agg(
            sort_array(collect_list(struct("reach", "author")), asc=False).alias(
                "aside"
            )
        )
    )
    suffix = F.filter(
        "aside",
        lambda author, index: ~meets_thresholds(index + 1, col("size"))
        | (author["reach"] > paired_reach),
    )
    sizes = memberships.groupBy("channel").agg(count("*").alias("size"))
    eligible_channels = sizes.filter(col("size") >= max(min_size, min_shared))
    channels = written(
        eligible_channels.join(suffix_candidates, "channel", "left").withColumn(
            "aside", suffix
        )
    )

    in_prefix = col("aside").isNull() | ~array_contains("aside.author", col("author"))
    pairs = _count_common_authors(
        skew_join(
            multi_channel_memberships, channels, ["channel"], "left_semi", in_prefix
        )
    )
    for side in "ab":
        details = channels.toDF(*[f"{column}_{side}" for column in channels.columns])
        pairs = skew_join(pairs, details, [f"channel_{side}"])

    candidates = _with_uncounted_authors(pairs).filter(
        pair_qualifies(col("counted") + zeroifnull(array_size("uncounted")))
    )
    lookups = candidates.withColumn("author", explode_outer("uncounted"))
    membership_flags = high_reach_memberships.select(
        "channel", "author", lit(True).alias("present")
    )
    shared = col("shared")
    return (
        skew_join(lookups, membership_flags, ["channel", "author"], "left")
        .groupBy("channel_a", "channel_b", "size_a", "size_b")
        .agg((F.max("counted") + count("present")).alias("shared"))
        .filter(pair_qualifies(shared))
        .withColumn("similarity", shared / (col("size_a") + col("size_b") - shared))
    )


def spanning_links(
    memberships: DataFrame, min_shared: int, min_similarity: Fraction
) -> DataFrame:
    """Return enough edges (``src``, ``dst``) to preserve the connected components of `overlapping_channels`.

    A few bots present in every channel would link all small channels with each other. Channels are therefore
    grouped into equivalence classes by their bots: authors who alone would generate more pairs than there are
    memberships. If bots link a channel to any member of a class, they also link it to the smallest member. It is
    enough to pair these class representatives and give each channel one edge to the best of them. Pairs that share
    any other author are found by the regular overlap join.
    """
    bot_threshold = max(math.isqrt(memberships.count()), ORDINARY_REACH)
    regular_edges = overlapping_channels(
        memberships, min_shared, min_similarity, paired_reach=bot_threshold
    )
    regular_edges = regular_edges.select(
        col("channel_a").alias("src"), col("channel_b").alias("dst")
    )

    bots = memberships.groupBy("author").count().filter(col("count") > bot_threshold)
    by_channel = skew_join(memberships, bots, ["author"], "left").groupBy("channel")
    channel_bots = sort_array(
        collect_list(when(col("count").isNotNull(), col("author")))
    )
    class_members = by_channel.agg(
        channel_bots.alias("bots"), count("*").alias("size")
    ).filter(size("bots") >= min_shared)
    class_members = written(class_members)
    if class_members.isEmpty():
        return regular_edges
    representatives = class_members.groupBy("bots").agg(
        F.min(struct("size", "channel")).alias("smallest")
    )
    class_bots = written(
        representatives.select(
            col("smallest").alias("channel"), explode("bots").alias("author")
        )
    )
    pairs = written(
        overlapping_channels(class_bots, min_shared).select(
            "channel_a", "channel_b", "shared"
        )
    )
    self_pairs = representatives.select(
        "smallest", col("smallest").alias("other"), size("bots").alias("shared")
    )
    class_pairs = union_by_name(
        [
            pairs.toDF("smallest", "other", "shared"),
            pairs.toDF("other", "smallest", "shared"),
            self_pairs,
        ]
    )

    # Solve the similarity condition for the maximum size at which a channel still links to ``other``.
    numerator, denominator = min_similarity.as_integer_ratio()
    class_pairs = class_pairs.withColumn(
        "room",
        col("shared") * (numerator + denominator) - col("other.size") * numerator,
    )
    class_edges = class_pairs.filter(
        col("smallest.size") * numerator <= col("room")
    ).select("smallest.channel", "other.channel")
    best_matches = (
        class_pairs.groupBy("smallest")
        .agg(F.max(struct("room", "other")).alias("best"))
        .join(representatives, "smallest")
    )
    matched_members = skew_join(class_members, best_matches, ["bots"]).filter(
        col("size") * numerator <= col("best.room")
    )
    return regular_edges.union(class_edges).union(
        matched_members.select("channel", "best.other.channel")
    )


def _count_common_authors(prefixes: DataFrame) -> DataFrame:
    """Count shared prefix authors per channel pair, tiling the self-join for high-reach authors to limit skew."""
    n_tiles = ceil(col("reach") / _TILE_WIDTH)
    channel_tile = pmod(xxhash64("channel"), n_tiles)
    all_tiles = explode(sequence(lit(0), n_tiles - 1))
    left = prefixes.select(
        "author",
        col("channel").alias("channel_a"),
        channel_tile.alias("row"),
        all_tiles.alias("column"),
    )
    right = prefixes.select(
        "author",
        col("channel").alias("channel_b"),
        all_tiles.alias("row"),
        channel_tile.alias("column"),
    )
    pairs = left.join(right, ["author", "row", "column"]).filter(
        col("channel_a") < col("channel_b")
    )
    return pairs.groupBy("channel_a", "channel_b").agg(count("*").alias("counted"))


def _with_uncounted_authors(pairs: DataFrame) -> DataFrame:
    """Add the authors that a pair may share beyond those counted, and the ``channel`` to look them up in.

    They all belong to one of the two suffixes: the one that extends to the lower (reach, author) value.
    """
    suffix_min_a, suffix_min_b = (
        try_element_at(f"aside_{side}", lit(-1)) for side in "ab"
    )
    use_suffix_a = suffix_min_b.isNull() | (suffix_min_a <= suffix_min_b)
    return pairs.withColumns(
        {
            "uncounted": when(use_suffix_a, col("aside_a.author")).otherwise(
                col("aside_b.author")
            ),
            "channel": when(use_suffix_a, col("channel_b")).otherwise(col("channel_a")),
        }
    )
