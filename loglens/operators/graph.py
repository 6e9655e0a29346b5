"""Friend-graph operators: adjacency parsing, inversion and link ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ordering import sorted_collect, top_n_per_group
from loglens.operators.skew import hot_keys, join_dealt
from loglens.session import checkpoint_root
from loglens.sources.tables import stored


def parse_adjacency(lines: DataFrame, col: str = "line") -> DataFrame:
    """``person:friend,friend,...`` lines to one ``(person, friend)`` row per listed friend.

    The line splits at its first ':'; empty friend names and lines without ':' give no edge.
    Repeats are kept.
    """
    parts = F.split(F.col(col), ":", 2)
    staged = lines.select(parts.alias("_p")).filter(F.size("_p") == 2)
    edges = staged.select(
        F.col("_p")[0].alias("person"), F.explode(F.split(F.col("_p")[1], ",")).alias("friend")
    )
    return edges.filter(F.col("friend") != "")


def invert_friends(edges: DataFrame) -> DataFrame:
    """``(friend, persons, n)``: everyone listing each friend, sorted, repeats kept.

    The sort is split over range partitions of ``(friend, person)``, so a hub listed by a
    large share of persons is sorted by several tasks; only its final array is assembled
    in one place.
    """
    return sorted_collect(edges, "friend", "person", "persons", "n")


def common_friends(edges: DataFrame) -> DataFrame:
    """``(person, friend, common, n)``: whom both a person and a friend they list have listed.

    ``common`` is sorted and leaves out the two themselves; pairs with nobody in common give no row.
    Repeated edges count once.

    Each pair is worked out once, even if both list each other: the shorter of the two lists is
    expanded, and each name on it is looked up among the edges of the other. So a long list costs
    nothing but look-ups, and no list is ever held in one piece. A person whom many list is a hot key in these joins; its rows
    are dealt to several tasks.
    """
    links = stored(edges.filter(F.col("person") != F.col("friend")).select("person", "friend").distinct(), "friend-links")
    sizes = stored(links.groupBy("person").agg(F.count(F.lit(1)).alias("size")), "friend-list-sizes")
    # Friends without a list of their own drop out here.
    listed = join_dealt(links, sizes.select(F.col("person").alias("friend"), F.col("size").alias("friend_size")), ["friend"])
    # Who lists only this friend has nobody in common with them.
    both = listed.join(sizes.filter("size > 1"), "person")
    own_shorter = F.struct("size", "person") < F.struct(F.col("friend_size").alias("size"), F.col("friend").alias("person"))
    pairs = both.select(
        F.when(own_shorter, F.col("person")).otherwise(F.col("friend")).alias("short"),
        F.when(own_shorter, F.col("friend")).otherwise(F.col("person")).alias("long"), own_shorter.alias("short_lists"))
    pairs = stored(pairs.groupBy("short", "long").agg(
        F.bool_or("short_lists").alias("short_lists"), F.bool_or(~F.col("short_lists")).alias("long_lists")), "friend-pairs")
    asked = join_dealt(pairs, links.select(F.col("person").alias("short"), F.col("friend").alias("name")), ["short"])
    found = asked.filter("name <> long").join(links.select(F.col("person").alias("long"), F.col("friend").alias("name")), ["long", "name"], "left_semi")
    common = found.groupBy("short", "long", "short_lists", "long_lists").agg(F.sort_array(F.collect_list("name")).alias("common"))
    sides = F.array(
        F.when(F.col("short_lists"), F.struct(F.col("short").alias("person"), F.col("long").alias("friend"))),
        F.when(F.col("long_lists"), F.struct(F.col("long").alias("person"), F.col("short").alias("friend"))))
    rows = common.select(F.explode(F.array_compact(sides)).alias("side"), "common")
    return rows.select("side.person", "side.friend", "common", F.size("common").alias("n"))


def friend_suggestions(edges: DataFrame, n: int = 10) -> DataFrame:
    """``(person, rank, suggestion, common)``: up to ``n`` names that most of a person's friends list and the person does not.

    ``common`` counts those friends; ties go to the smaller name. Repeated edges count once.

    Every way of two links is one row of the join. All ways of a person are counted in one place, together with the
    links that rule a name out, so only the best names of each person move on. The links to a friend whom many list
    are dealt to several tasks, and so are the names found for a person with a very long list.
    """
    links = stored(edges.select("person", "friend").distinct(), "friend-links")
    ways = join_dealt(
        links.select("person", F.col("friend").alias("via")), links.select(F.col("person").alias("via"), F.col("friend").alias("suggestion")), ["via"])
    found = ways.filter(F.col("person") != F.col("suggestion")).select("person", "suggestion", F.lit(False).alias("listed"))
    listed = links.select("person", F.col("friend").alias("suggestion"), F.lit(True).alias("listed"))
    dealt = found.union(listed).join(hot_keys(links, ["person"]), "person", "left").select(
        "person", "suggestion", "listed", F.pmod(F.xxhash64("suggestion"), F.coalesce("_tasks", F.lit(1))).alias("_task"))
    # Twice the usual number of partitions, since a task holds its names while it counts them.
    parts = 2 * int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counted = dealt.repartition(parts, "person", "_task").groupBy("person", "_task", "suggestion").agg(
        F.count(F.lit(1)).alias("common"), F.bool_or("listed").alias("listed"))
    best = top_n_per_group(counted.filter("NOT listed"), ["person"], [F.desc("common"), "suggestion"], n)
    return best.select("person", "rank", "suggestion", "common")


def pagerank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    src: str = "person",
    dst: str = "friend",
    checkpoint_every: int = 5,
) -> DataFrame:
    """Unnormalised link rank over the distinct edges, as ``(node, rank)``.

    Round 0 gives 1.0 to every node with an outgoing link. Each round a ranked node sends
    ``rank / out_degree`` along each of its links, and only nodes that received something
    hold a rank: ``(1 - damping) + damping * received``. Dead ends' rank is lost.

    The weighted links are hash-partitioned by source and cached once, so each round only
    moves the (one row per node) rank table and the contributions, which are summed
    map-side before their shuffle. The rank table is checkpointed to the shared checkpoint
    folder every ``checkpoint_every`` rounds to keep the plan from growing.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()
    degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    weighted = (
        links.join(degree, "src")
        .select("src", "dst", (F.lit(1.0) / F.col("out")).alias("share"))
        .repartition(parts, "src")
        .persist()
    )
    ranks = degree.select(F.col("src").alias("node"), F.lit(1.0).alias("rank"))
    for i in range(1, iterations + 1):
        sent = weighted.join(ranks, weighted["src"] == ranks["node"]).select(
            "dst", (F.col("rank") * F.col("share")).alias("c")
        )
        ranks = sent.groupBy("dst").agg(F.sum("c").alias("received")).select(
            F.col("dst").alias("node"), (F.lit(1.0 - damping) + F.lit(damping) * F.col("received")).alias("rank")
        )
        if checkpoint_every and i % checkpoint_every == 0 and i < iterations:
            ranks = ranks.checkpoint(eager=True)
    return ranks
