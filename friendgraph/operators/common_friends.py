"""Common friends of all linked pairs at once, each triangle of links found a single time.

An id that both users of a pair list is linked to both, so the three form a triangle. Users
are put in one order, those with very many links last, and each link belongs to the earlier
of its users, its *owner*. A user then owns few links, however many it has (Chiba and
Nishizeki 1985; Suri and Vassilvitskii 2011). For each link the owner's later links are sent
to the other user and compared with those that this one owns, which finds every triangle once,
and gives all three pairs their common friend.

Whole parts of lists are sent, not a row for each id and pair. What is found goes back to the
owners, where their pairs are counted or listed without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from friendgraph.operators.skew import HeavyKeys, rows_per_split, split_join, top_keys
from friendgraph.session import materialize

# Users with more links than this can be put last, by their number of links ...
MANY_LINKS = 64
# ... but no more than so many users, whose numbers every task holds.
MOST_POPULAR = 1 << 18

IDS = "array<bigint>"


def many_links(links: DataFrame) -> int:
    """The number of links above which users are put in order by it."""
    return max(MANY_LINKS, 2 * links.count() // MOST_POPULAR)


def popular_users(links: DataFrame, least: int) -> DataFrame:
    """``(user_id, n_links)`` of users with more than ``least`` links."""
    ends = links.select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
    counts = ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_links"))
    return materialize(counts.where(F.col("n_links") > least), "popular-users")


def owned_links(links: DataFrame, popular: DataFrame) -> DataFrame:
    """``(user_id, later, unlisted, unlisting)``: the users on the links that each user owns, in order.

    ``unlisted`` are those of ``later`` whom the owner doesn't list, ``unlisting`` those who don't list the owner.
    """
    for side in ("user_a", "user_b"):
        numbers = popular.select(F.col("user_id").alias(side), F.col("n_links").alias(f"n_{side}"))
        links = links.join(F.broadcast(numbers), side, "left")
    n_a, n_b = (F.coalesce(f"n_{side}", F.lit(0)) for side in ("user_a", "user_b"))
    a_owns = n_a <= n_b
    pick = lambda a, b: F.when(a_owns, a).otherwise(b)
    owned = links.select(
        pick(F.col("user_a"), F.col("user_b")).alias("user_id"),
        pick(F.col("user_b"), F.col("user_a")).alias("other"),
        pick(n_b, n_a).alias("n_other"),
        pick(F.col("a_lists_b"), F.col("b_lists_a")).alias("listed"),
        pick(F.col("b_lists_a"), F.col("a_lists_b")).alias("listing"),
    )
    # Dealt as plain rows, which are smaller than half-built lists.
    return owned.repartition("user_id").groupBy("user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("n_other", "other"))), lambda o: o["other"]).alias("later"),
        F.collect_list(F.when(~F.col("listed"), F.col("other"))).alias("unlisted"),
        F.collect_list(F.when(~F.col("listing"), F.col("other"))).alias("unlisting"),
    )


def _heavy_receivers(owned: DataFrame, popular: DataFrame, least: int) -> HeavyKeys:
    """Users to whom so many ids are sent that several tasks must compare them."""
    n = F.size("later")
    sent = owned.select(n.alias("n"), F.posexplode("later").alias("place", "met")).select("met", (F.col("n") - F.col("place") - 1).alias("ids"))
    longest = owned.agg(F.max(n)).first()[0] or 0
    if least * longest <= rows_per_split(owned):
        # Nobody else has enough links for that.
        sent = sent.join(F.broadcast(popular.select(F.col("user_id").alias("met"))), "met", "left_semi")
    return HeavyKeys.of(top_keys(sent.groupBy("met").agg(F.sum("ids").alias("ids")), "met", "ids"))


def _without(ids: Column, *others: str) -> Column:
    """``ids`` that are in none of the lists ``others``, most of which are empty."""
    for other in others:
        ids = F.when(F.size(other) == 0, ids).otherwise(F.array_except(ids, F.col(other)))
    return ids


def _finding(owner: Column, other: Column, common: Column, pairs_with: Column) -> Column:
    """What ``owner`` is told: ``common`` are shared with ``other``, and ``other`` is shared with each of ``pairs_with``."""
    return F.struct(owner.alias("owner"), other.alias("other"), common.alias("common"), pairs_with.alias("pairs_with"))


def _findings_of_triangles(senders: DataFrame, owned: DataFrame, heavy: HeavyKeys) -> DataFrame:
    none = F.array().cast(IDS)
    sent = senders.select("user_id", "later", "unlisted", "unlisting", F.posexplode("later").alias("place", "met"))
    sent = sent.where(F.col("place") + 1 < F.size("later")).select(
        "met",
        F.col("user_id").alias("sender"),
        F.slice("later", F.col("place") + 2, F.size("later")).alias("rest"),
        F.col("unlisted").alias("s_unlisted"),
        F.col("unlisting").alias("s_unlisting"),
    )
    own = owned.select(F.col("user_id").alias("met"), "later", "unlisted", "unlisting")
    found = split_join(sent, own, "met", heavy, spread=["sender"]).withColumn("third", F.array_intersect("rest", "later"))
    listed, listing = ~F.array_contains("s_unlisted", F.col("met")), ~F.array_contains("s_unlisting", F.col("met"))
    third = F.col("third")
    # Both users of the pair list each other and the common friend.
    of_link = F.when(listed & listing, _without(third, "s_unlisted", "unlisted")).otherwise(none)
    of_sender = F.when(listed, _without(third, "s_unlisted", "s_unlisting", "unlisting")).otherwise(none)
    of_met = F.when(listing, _without(third, "unlisted", "unlisting", "s_unlisting")).otherwise(none)
    told = F.array(
        _finding(F.col("sender"), F.col("met"), of_link, of_sender),
        _finding(F.col("met"), F.col("sender"), none, of_met),
    )
    return found.select(F.inline(told)).where((F.size("common") > 0) | (F.size("pairs_with") > 0))


def _findings_of_self_entries(links: DataFrame, owned: DataFrame) -> DataFrame:
    """A user who lists itself is shared with everyone it is joined to both ways."""
    selves = materialize(links.where("user_a = user_b").select(F.col("user_a").alias("self")), "self-entries")
    two_way = F.array_except("later", F.concat("unlisted", "unlisting"))
    pairs = owned.select(F.col("user_id").alias("owner"), F.explode(two_way).alias("other"))
    shared = [pairs.join(selves, F.col(side) == F.col("self")) for side in ("owner", "other")]
    return shared[0].unionByName(shared[1]).select("owner", "other", F.array("self").alias("common"), F.array().cast(IDS).alias("pairs_with"))


def common_friends(links: DataFrame, longest: int | None = None) -> DataFrame:
    """``(owner, other, common_id)``: each id that both users of a pair list who list each other.

    ``links`` are those of :func:`friendgraph.operators.adjacency.pair_links`, stored. Each of them
    also has a row without a ``common_id``. All rows of an owner are in one partition.
    With ``longest``, :func:`many_links` or more, pairs of two users who both have more links are left out.
    """
    between_two = links.where("user_a != user_b")
    least = many_links(between_two)
    popular = popular_users(between_two, least)
    owned = materialize(owned_links(between_two, popular), "owned-links")
    heavy = _heavy_receivers(owned, popular, least)
    none, nobody = F.array().cast(IDS), F.lit(None).cast("long")
    alone = links.where("user_a = user_b").select("user_a", nobody, none, F.array("user_a"))
    all_links = owned.select("user_id", nobody, none, "later")
    senders = owned
    if longest is not None:
        # The other users on the links that they own have as many links or more.
        left_out = F.broadcast(popular.where(F.col("n_links") > longest).select(F.col("user_id").alias("owner")))
        senders = owned.join(left_out, F.col("user_id") == F.col("owner"), "left_anti")
    told = _findings_of_triangles(senders, owned, heavy).union(_findings_of_self_entries(links, owned)).union(all_links).union(alone)
    if longest is not None:
        told = told.join(left_out, "owner", "left_anti")
    rows = F.concat(
        F.transform("common", lambda c: F.struct(F.col("other").alias("other"), c.alias("common_id"))),
        F.transform("pairs_with", lambda p: F.struct(p.alias("other"), F.col("other").alias("common_id"))),
    )
    return told.repartition("owner").select("owner", F.inline(rows))


def _by_pair(common: DataFrame, value: Column) -> DataFrame:
    pairs = common.groupBy("owner", "other").agg(value)
    return pairs.select(F.least("owner", "other").alias("user_a"), F.greatest("owner", "other").alias("user_b"), pairs.columns[-1])


def common_friend_counts(links: DataFrame, longest: int | None = None) -> DataFrame:
    """``(user_a, user_b, mutual_count)`` of every row of ``links``, 0 where the two share nobody or don't both list each other.

    ``longest`` is as in :func:`common_friends`.
    """
    return _by_pair(common_friends(links, longest), F.count("common_id").alias("mutual_count"))


def common_friend_lists(links: DataFrame) -> DataFrame:
    """``(user_a, user_b, mutual_friends)`` of every row of ``links``, ascending ids, empty where the count is 0."""
    return _by_pair(common_friends(links), F.array_sort(F.collect_list("common_id")).alias("mutual_friends"))
