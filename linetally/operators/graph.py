"""Friend-graph operators over adjacency lines.

A line names an owner and the ids it lists. ``adjacency`` parses lines,
``pairs_within`` expands a sorted list into all its pairs, and the graph
measures (common and mutual friends, degrees, one-way listings, triangles,
components, distances, PageRank and recommendations) are joins and
aggregations over distinct directed edges.

Skew: a handful of celebrity ids are listed by many owners and own very
long lines. Pair expansion splits a long list into fixed-size index blocks
and shuffles the blocks, so no single task expands a whole long line. Edge
relations are reduced with aggregations keyed on the canonical (smaller,
larger) pair rather than self-joins, which keeps every key small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.joins import checked_broadcast
from linetally.operators.ordering import top_n_per_group, with_positions
from linetally.operators.parsing import parse_lines
from linetally.operators.partitioning import spread
from linetally.session import materialize

PAIR_BLOCK = 256

# Suggestions are counted for so many friends of friends at a time, and a task gets about so many listings.
HOPS_AT_ONCE = 1_000_000
PART_LISTINGS = 20_000_000
LAST = (1 << 32) - 1  # people's numbers take 32 bits
SUGGESTIONS = pa.schema([("person", pa.int64()), ("suggestion", pa.int64()), ("score", pa.int64())])


def adjacency(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: file, offset, owner, friends (distinct, sorted)."""
    return (parse_lines(lines, "adjacency").where(F.col("outcome") == "ok")
            .select("file", "offset", "owner", "friends"))


def pairs_within(df: DataFrame, keys: Sequence[str], items: str, block: int = PAIR_BLOCK,
                 a: str = "person_a", b: str = "person_b") -> DataFrame:
    """Every pair (x[i], x[j]), i < j, of each row's sorted distinct ``items``.

    Rows are first spread over tasks by a hash of their keys. A row with at
    most ``block`` items expands inside its task. A longer row is cut into blocks of ``block`` items; each pair of blocks (I <= J)
    becomes one row carrying its two slices, those rows are spread over
    tasks by a shuffle, and each task expands its block pairs. The shuffle
    moves about d * d / block items for a list of d items, against d * d / 2
    output pairs.
    """
    arr = F.col(items)
    d = F.size(arr)
    keep = [*keys]

    # Lists are spread over tasks before expanding: the output grows with the
    # square of a list's length, so where a list sits matters more than how
    # the input happened to be split.
    small = (spread(df.where(d <= block), *keep)
             .select(*keep, F.posexplode(items).alias("_i", a), arr.alias("_arr")))
    small = small.select(*keep, a, F.explode(F.slice("_arr", F.col("_i") + 2, F.lit(block))).alias(b))

    big = df.where(d > block).select(*keep, arr.alias("_arr"), F.ceil(d / F.lit(block)).cast("int").alias("_nb"))
    big = big.select(*keep, "_arr", "_nb", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_bi"))
    big = big.select(*keep, "_arr", "_bi", F.explode(F.sequence("_bi", F.col("_nb") - 1)).alias("_bj"))
    big = big.select(*keep, "_bi", "_bj",
                     F.slice("_arr", F.col("_bi") * block + 1, F.lit(block)).alias("_sa"),
                     F.slice("_arr", F.col("_bj") * block + 1, F.lit(block)).alias("_sb"))
    big = spread(big, *keep, "_bi", "_bj")
    same = (big.where(F.col("_bi") == F.col("_bj"))
            .select(*keep, F.posexplode("_sa").alias("_i", a), "_sa")
            .select(*keep, a, F.explode(F.slice("_sa", F.col("_i") + 2, F.lit(block))).alias(b)))
    cross = (big.where(F.col("_bi") < F.col("_bj"))
             .select(*keep, F.explode("_sa").alias(a), "_sb")
             .select(*keep, a, F.explode("_sb").alias(b)))
    return small.unionByName(same).unionByName(cross)


def pairs_of_members(df: DataFrame, group: str, member: str, block: int = PAIR_BLOCK,
                     a: str = "person_a", b: str = "person_b") -> DataFrame:
    """Every pair (x, y), x < y, of distinct members within each group,
    without ever gathering a whole group into one row.

    Members are hashed into ceil(size / block) buckets per group, each
    bucket collected as a sorted array of about ``block`` members. A bucket
    is sent once to each bucket it is paired with (I <= J), where the two
    expand into the pairs between (or within) them. Bucket pairs meet by
    (group, I, J), so the pairs of a group as large as a third of all rows
    are spread over all tasks.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    nb = F.greatest(F.ceil(F.col("_size") / F.lit(block)), F.lit(1)).cast("bigint")
    bucketed = (df.join(sizes, group)
                .select(group, member, F.pmod(F.xxhash64(member), nb).alias("_k"), nb.alias("_nb")))
    buckets = (bucketed.groupBy(group, "_k", "_nb")
               .agg(F.array_sort(F.collect_list(member)).alias("_m")))
    left = buckets.select(group, F.col("_k").alias("_i"), F.explode(F.sequence("_k", F.col("_nb") - 1)).alias("_j"),
                          F.col("_m").alias("_x"))
    right = buckets.select(group, F.explode(F.sequence(F.lit(0).cast("bigint"), "_k")).alias("_i"), F.col("_k").alias("_j"),
                           F.col("_m").alias("_y"))
    pairs = spread(left, group, "_i", "_j").join(spread(right, group, "_i", "_j"), [group, "_i", "_j"])
    same = (pairs.where(F.col("_i") == F.col("_j"))
            .select(group, F.posexplode("_x").alias("_p", a), "_x")
            .select(group, a, F.explode(F.slice("_x", F.col("_p") + 2, F.greatest(F.size("_x"), F.lit(1))))
                    .alias(b)))
    cross = (pairs.where(F.col("_i") < F.col("_j"))
             .select(group, F.explode("_x").alias("_u"), "_y")
             .select(group, "_u", F.explode("_y").alias("_v"))
             .select(group, F.least("_u", "_v").alias(a), F.greatest("_u", "_v").alias(b)))
    return same.unionByName(cross)


def friend_pairs(adj: DataFrame) -> DataFrame:
    """(file, offset, person_a, person_b, owner) for every friend pair of a line."""
    pairs = pairs_within(adj, ["file", "offset", "owner"], "friends")
    return pairs.select("file", "offset", "person_a", "person_b", "owner")


def join_sorted(values: Column, sep: str = ":") -> Column:
    return F.array_join(F.array_sort(values), sep)


def common_friends(adj: DataFrame) -> DataFrame:
    """Per pair, the owners whose line names both, one entry per line."""
    pairs = pairs_within(adj.select("file", "offset", "owner", "friends"), ["file", "offset", "owner"], "friends")
    return pairs.groupBy("person_a", "person_b").agg(join_sorted(F.collect_list("owner")).alias("common"))


def edges(adj: DataFrame) -> DataFrame:
    """Distinct directed listings (owner, friend), self-listings dropped."""
    return (adj.select("owner", F.explode("friends").alias("friend"))
            .where(F.col("owner") != F.col("friend")).distinct())


def people(adj: DataFrame) -> DataFrame:
    """Every id that owns a line or is listed."""
    return (adj.select(F.col("owner").alias("person"))
            .unionByName(adj.select(F.explode("friends").alias("person"))).distinct())


def edge_directions(e: DataFrame) -> DataFrame:
    """Per unordered pair (lo < hi): whether lo lists hi and whether hi lists lo."""
    lo = F.least("owner", "friend")
    hi = F.greatest("owner", "friend")
    return (e.select(lo.alias("lo"), hi.alias("hi"), (F.col("owner") == lo).alias("_up"))
            .groupBy("lo", "hi")
            .agg(F.max(F.col("_up").cast("int")).alias("lo_lists_hi"),
                 F.max((~F.col("_up")).cast("int")).alias("hi_lists_lo")))


def mutual_edges(e: DataFrame) -> DataFrame:
    """Unordered mutual friendships (lo, hi), both directions declared."""
    return (edge_directions(e).where((F.col("lo_lists_hi") == 1) & (F.col("hi_lists_lo") == 1))
            .select("lo", "hi"))


def one_way(e: DataFrame) -> DataFrame:
    """Listings (owner, friend) that the friend does not return."""
    d = edge_directions(e)
    up = d.where((F.col("lo_lists_hi") == 1) & (F.col("hi_lists_lo") == 0)).select(
        F.col("lo").alias("owner"), F.col("hi").alias("friend"))
    down = d.where((F.col("lo_lists_hi") == 0) & (F.col("hi_lists_lo") == 1)).select(
        F.col("hi").alias("owner"), F.col("lo").alias("friend"))
    return up.unionByName(down)


def undirected(pairs: DataFrame, a: str = "lo", b: str = "hi") -> DataFrame:
    """Both directions of each unordered pair as (node, nbr)."""
    return (pairs.select(F.col(a).alias("node"), F.col(b).alias("nbr"))
            .unionByName(pairs.select(F.col(b).alias("node"), F.col(a).alias("nbr"))))


def mutual_friends(adj: DataFrame) -> DataFrame:
    """Per pair, the distinct ids that are mutual friends of both."""
    mutual = undirected(materialize(mutual_edges(edges(adj)), "mutual-edges"))
    pairs = pairs_of_members(mutual, "node", "nbr")
    return pairs.groupBy("person_a", "person_b").agg(join_sorted(F.collect_list("node")).alias("common"))


def degrees(adj: DataFrame) -> DataFrame:
    """Per person: ids listed, owners listing it, mutual friendships."""
    e = edges(adj)
    listed = e.groupBy(F.col("owner").alias("person")).agg(F.count(F.lit(1)).alias("listed"))
    listed_by = e.groupBy(F.col("friend").alias("person")).agg(F.count(F.lit(1)).alias("listed_by"))
    mutual = (undirected(mutual_edges(e)).groupBy(F.col("node").alias("person"))
              .agg(F.count(F.lit(1)).alias("mutual")))
    out = people(adj)
    for part in (listed, listed_by, mutual):
        out = out.join(part, "person", "left")
    return out.select("person", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                  for c in ("listed", "listed_by", "mutual")])


def triangles(adj: DataFrame) -> DataFrame:
    """Per person, the triangles of mutual friendships it belongs to.

    Each mutual edge is oriented from the endpoint of lower (degree, id) to
    the higher one, so every vertex keeps at most about sqrt(2m) outgoing
    edges. Pairs of a vertex's outgoing neighbours (bucketed, never gathered
    into one row) are wedges; a wedge
    closed by a mutual edge is a triangle, found exactly once at its lowest
    vertex.
    """
    m = materialize(mutual_edges(edges(adj)), "mutual-edges")
    und = undirected(m)
    deg = und.groupBy("node").agg(F.count(F.lit(1)).alias("deg"))
    ranked = (und.join(deg, "node")
              .join(deg.select(F.col("node").alias("nbr"), F.col("deg").alias("nbr_deg")), "nbr"))
    lower_first = ((F.col("deg") < F.col("nbr_deg"))
                   | ((F.col("deg") == F.col("nbr_deg")) & (F.col("node") < F.col("nbr"))))
    wedges = pairs_of_members(ranked.where(lower_first).select("node", "nbr"), "node", "nbr", a="v", b="w")
    closed = wedges.join(m, (F.col("v") == F.col("lo")) & (F.col("w") == F.col("hi")), "left_semi")
    members = closed.select(F.explode(F.array("node", "v", "w")).alias("person"))
    counts = members.groupBy("person").agg(F.count(F.lit(1)).alias("triangles"))
    with_friends = und.select(F.col("node").alias("person")).distinct()
    return (with_friends.join(counts, "person", "left")
            .select("person", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def undirected_listing_edges(adj: DataFrame) -> DataFrame:
    """Owner-to-listed edges as unordered pairs (lo < hi), self-loops dropped."""
    e = adj.select("owner", F.explode("friends").alias("friend")).where(F.col("owner") != F.col("friend"))
    return e.select(F.least("owner", "friend").alias("lo"), F.greatest("owner", "friend").alias("hi")).distinct()


def components(adj: DataFrame) -> DataFrame:
    """Connected component of every id, labelled by its smallest id."""
    centre = component_centres(undirected_listing_edges(adj)).select(
        F.col("node").alias("person"), "component")
    return (people(adj).join(centre, "person", "left")
            .select("person", F.coalesce("component", "person").alias("component")))


def component_centres(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for all nodes but that member.

    ``links`` holds unordered pairs (``lo`` < ``hi``). Alternating large-star
    and small-star rounds (Kiveris et al., 2014) shrink every component to a
    star around its smallest id in a logarithmic number of rounds. Each round
    is a few aggregations and joins; the edge set is written to the checkpoint
    folder between rounds so lineage stays short and a lost executor recomputes
    one round at most. They end when all components are stars: no larger end
    of an edge has another edge.
    """
    def all_stars(edges: DataFrame) -> bool:
        ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("_up")).unionByName(
            edges.select(F.col("lo").alias("node"), F.lit(0).alias("_up")))
        return ends.groupBy("node").agg(F.sum("_up").alias("_ups"), F.count(F.lit(1)).alias("_all")).where("_ups > 0 and _all > 1").isEmpty()

    e = materialize(links.select("lo", "hi"), "component-edges")
    while not all_stars(e):
        e = materialize(_small_star(_large_star(e)), "component-edges")
    return e.select(F.col("hi").alias("node"), F.col("lo").alias("component"))


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the node's smallest neighbour-or-self."""
    both = undirected(e)
    low = both.groupBy("node").agg(F.least(F.min("nbr"), F.col("node")).alias("m"))
    out = (both.where(F.col("nbr") > F.col("node")).join(low, "node")
           .select(F.col("nbr").alias("a"), F.col("m").alias("b")))
    return out.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where(
        F.col("hi") != F.col("lo")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = e.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("m"))
    members = e.select(F.col("hi").alias("node"), F.col("lo").alias("v")).unionByName(
        e.select(F.col("hi").alias("node"), F.col("hi").alias("v")))
    out = members.join(low, "node").select("v", "m")
    return (out.select(F.greatest("v", "m").alias("hi"), F.least("v", "m").alias("lo"))
            .where(F.col("hi") != F.col("lo")).distinct())


def hops_from(adj: DataFrame, source: str) -> DataFrame:
    """Breadth-first hop counts from ``source`` over undirected listing edges.

    One round per hop: the frontier joins the edge list and unvisited
    neighbours become the next frontier. Each frontier is written once to
    the checkpoint folder; together they are the visited nodes.
    """
    nbrs = materialize(undirected(undirected_listing_edges(adj)), "hop-edges")
    spark = adj.sparkSession
    present = people(adj).where(F.col("person") == source).limit(1).count() > 0
    if not present:
        return spark.createDataFrame([], "person string, hops int")
    frontier = materialize(spark.createDataFrame([(source, 0)], "person string, hops int"), "hop-frontier")
    folders = []
    while frontier.limit(1).count():
        folders.append(frontier.scratch_folder)
        visited = spark.read.schema("person string, hops int").parquet(*folders)
        reached = (frontier.join(nbrs, frontier["person"] == nbrs["node"])
                   .select(F.col("nbr").alias("person")).distinct()
                   .join(visited, "person", "left_anti")
                   .select("person", F.lit(len(folders)).alias("hops")))
        frontier = materialize(reached, "hop-frontier")
    return visited


def pagerank(adj: DataFrame, damping: float = 0.85, tol: float = 1e-5, max_iter: int = 300) -> DataFrame:
    """PageRank over distinct listings, dangling mass spread evenly.

    Ranks live in a table of one row per node; each iteration joins ranks to
    out-edges, which stay where they are (ranks move to them, never whole
    through Spark's driver as a broadcast), sums contributions per target (combined map-side, so a
    celebrity listed by many owners is summed by many tasks) and adds the
    teleport and dangling shares. Each written iteration keeps the previous
    rank beside the new one, so the largest relative change among ranks
    above 1/(10N) and the next dangling mass come from one small aggregate
    over that table. Iteration stops when the change falls below ``tol``;
    with damping 0.85 the remaining error is then below about 6 * tol
    relative.
    """
    spark = adj.sparkSession
    e = edges(adj)
    outdeg = e.groupBy("owner").agg(F.count(F.lit(1)).alias("_out"))
    nodes = (people(adj).join(outdeg.withColumnRenamed("owner", "person"), "person", "left")
             .select("person", F.col("_out").isNull().alias("_dangling")))
    nodes = materialize(nodes, "rank-nodes")
    n, dangling_count = nodes.agg(F.count(F.lit(1)), F.count(F.when(F.col("_dangling"), True))).first()
    if n == 0:
        return spark.createDataFrame([], "person string, rank double")
    links = spread(materialize(e.join(outdeg, "owner"), "rank-links"), "owner").persist(StorageLevel.DISK_ONLY)
    ranks = materialize(nodes.select("person", "_dangling", F.lit(None).cast("double").alias("_old"),
                                     F.lit(1.0 / n).alias("rank")), "rank")
    dangling = dangling_count / n
    floor = 1.0 / (10 * n)
    for _ in range(max_iter):
        contrib = (links.join(ranks.select(F.col("person").alias("owner"), "rank").hint("merge"), "owner")
                   .groupBy(F.col("friend").alias("person"))
                   .agg(F.sum(F.col("rank") / F.col("_out")).alias("_in")))
        base = (1.0 - damping) / n + damping * dangling / n
        step = (ranks.join(contrib.hint("merge"), "person", "left")
                .select("person", "_dangling", F.col("rank").alias("_old"),
                        (F.lit(base) + damping * F.coalesce("_in", F.lit(0.0))).alias("rank")))
        ranks = materialize(step, "rank")
        change, dangling = ranks.agg(
            F.max(F.when(F.col("_old") >= floor, F.abs(F.col("rank") - F.col("_old")) / F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("_dangling"), F.col("rank"))), F.lit(0.0))).first()
        if change is None or change < tol:
            break
    else:
        raise RuntimeError(f"ranks still changed by {change} after {max_iter} rounds")
    links.unpersist()
    return ranks.select("person", "rank")


def two_hops(listings: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """(person, via, suggestion) for every listing of a listed friend, except of the person itself.

    The people who list a hot friend are hashed into blocks of about
    ``block``; the friend's own list is repeated for each block, and the two
    meet by (friend, block), so no friend's rows all form in one task.
    """
    hot = materialize(listings.groupBy(F.col("friend").alias("via")).agg(F.ceil(F.count(F.lit(1)) / block).alias("_blocks"))
                      .where("_blocks > 1"), "hot-friends")
    hot = checked_broadcast(hot)
    blocks = F.coalesce("_blocks", F.lit(1).cast("bigint"))
    first = (listings.select(F.col("owner").alias("person"), F.col("friend").alias("via")).join(hot, "via", "left")
             .select("via", F.pmod(F.xxhash64("person"), blocks).alias("_block"), "person"))
    second = (listings.select(F.col("owner").alias("via"), F.col("friend").alias("suggestion")).join(hot, "via", "left")
              .select("via", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("_block"), "suggestion"))
    return (spread(first, "via", "_block").join(spread(second, "via", "_block"), ["via", "_block"])
            .where(F.col("person") != F.col("suggestion")).select("person", "via", "suggestion"))


def suggested(lists: pa.Table, others: pa.Table, k: int) -> pa.Table:
    """The ``k`` best suggestions for each owner in ``lists``, among the people named in ``others``.

    Both tables have an ``owner``, a ``part`` and the sorted ``friends`` of
    that part. Suggestions are counted for some owners at a time, so memory
    follows the lists and not the friends of friends.
    """
    def listings(table: pa.Table, shift: int = 0) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by("owner").combine_chunks()
        sizes = pc.list_value_length(table.column("friends")).to_numpy()
        return np.repeat(table.column("owner").to_numpy() << shift, sizes), pc.list_flatten(table.column("friends")).to_numpy()

    vias, named = listings(others)
    owners, friends = listings(lists)
    heads = np.flatnonzero(np.diff(owners, prepend=-1))
    known = lists.filter(pc.equal(lists.column("part"), others.column("part")[0]))
    known = np.concatenate([owners[heads] << 32 | owners[heads], np.bitwise_or(*listings(known, 32))])
    known.sort()
    starts = np.searchsorted(vias, friends)
    sizes = np.searchsorted(vias, friends, "right") - starts
    totals = np.concatenate([[0], np.cumsum(sizes)])
    group = totals[heads] // HOPS_AT_ONCE
    cuts = [*heads[np.flatnonzero(np.diff(group, prepend=-1))], len(owners)]
    found = []
    for a, b in zip(cuts, cuts[1:]):
        places = np.repeat(starts[a:b] - totals[a:b], sizes[a:b]) + np.arange(totals[a], totals[b])
        pairs = np.repeat(owners[a:b] << 32, sizes[a:b]) | named[places]
        pairs.sort()
        first = np.flatnonzero(np.diff(pairs, prepend=-1))
        score, pairs = np.diff(first, append=len(pairs)), pairs[first]
        listed = known[slice(*np.searchsorted(known, [owners[a] << 32, owners[b - 1] + 1 << 32]))]
        at = np.searchsorted(pairs, listed)
        inside = at < len(pairs)
        score[at[inside][pairs[at[inside]] == listed[inside]]] = 0
        pairs, score = pairs[score > 0], score[score > 0]
        # Of two values, the larger has the higher score or, at the same score, the smaller suggestion.
        values, people = score << 32 | (LAST - (pairs & LAST)), pairs >> 32
        for _ in range(k):
            if not len(values):
                break
            begin = np.flatnonzero(np.diff(people, prepend=-1))
            best = np.maximum.reduceat(values, begin)
            found.append(pa.table({"person": people[begin], "suggestion": LAST - (best & LAST), "score": best >> 32}))
            rest = values != np.repeat(best, np.diff(begin, append=len(values)))
            values, people = values[rest], people[rest]
    return pa.concat_tables([SUGGESTIONS.empty_table(), *found])


def recommendations(adj: DataFrame, k: int = 5) -> DataFrame:
    """Up to ``k`` ids per person that it does not list, scored by how many
    of its listed friends list them; ties by id.

    People are numbered in the order of their ids and dealt into parts. A
    task gets the lists of one part's people and, of everyone's lists, the
    friends in one part. It counts all suggestions between the two and keeps
    the best, so lists are shuffled and friends of friends never are.
    """
    e = materialize(edges(adj), "listings")
    ids = e.select(F.explode(F.array("owner", "friend")).alias("id")).distinct()
    ids = materialize(with_positions(ids, [F.col("id")], pos_col="number"), "people")
    n = e.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    parts = max(math.ceil(math.sqrt(int(n) if str(n).isdigit() else 200)), math.ceil(e.count() / PART_LISTINGS))
    numbered = (e.join(ids.select(F.col("id").alias("owner"), F.col("number").alias("_owner")), "owner")
                .join(ids.select(F.col("id").alias("friend"), F.col("number").alias("_friend")), "friend"))
    lists = materialize(numbered.groupBy(F.col("_owner").alias("owner"), (F.col("_friend") % parts).alias("part"))
                        .agg(F.array_sort(F.collect_list("_friend")).alias("friends")), "numbered-lists")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    own = lists.select("*", (F.col("owner") % parts).alias("_row"), every.alias("_column"))
    others = lists.select("*", every.alias("_row"), F.col("part").alias("_column"))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        return suggested(left, right, k) if left.num_rows and right.num_rows else SUGGESTIONS.empty_table()

    cell = ("_row", "_column")
    found = (spread(own, *cell).groupBy(*cell).cogroup(spread(others, *cell).groupBy(*cell))
             .applyInArrow(best, "person long, suggestion long, score long"))
    top = top_n_per_group(found, ["person"], k, [F.col("score").desc(), F.col("suggestion").asc()])
    return (top.withColumnsRenamed({"person": "_person", "suggestion": "_suggestion"})
            .join(ids.select(F.col("number").alias("_person"), F.col("id").alias("person")), "_person")
            .join(ids.select(F.col("number").alias("_suggestion"), F.col("id").alias("suggestion")), "_suggestion")
            .select("person", F.col("pos").cast("int"), "suggestion", "score"))
