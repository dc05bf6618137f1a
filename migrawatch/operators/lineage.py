"""Commit graphs: ancestor counts, longest chains and base-branch inference.

Following parents one commit per round would take as many Spark rounds as
the longest history, and listing what every commit reaches grows with the
square of the history. Instead:

1. A commit is *linked* to its parent when it has exactly one parent and
   that parent has exactly one child. Maximal linked runs are segments;
   every commit belongs to exactly one, at an offset above the segment's
   bottom commit. Pointer doubling finds them in ``log2(longest segment)``
   rounds. The parents of a segment's bottom are tops of other segments.
2. Longest paths come from contracting the graph of segments: an edge to a
   segment with one way on is replaced by an edge to where that leads, and
   edges that then end in the same place become one. The edges never grow in
   number, and histories of branches merged back shrink in logarithmic rounds.
3. Segments are strung into chains: each follows its deepest parent, and a
   parent continues the child with most segments above it. What a ref reaches
   of a chain is always its lower end, so one number per ref and chain
   describes a history. A long main line is one chain, so walking from the
   refs takes one round per change of chain, not one per merge.

Counts are then sums over chains, and an intersection of two ancestor sets
is a sum over shared chains of the shorter end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from migrawatch.session import store_round, store_step

CANDIDATES = ["main", "master", "develop", "integration", "prod", "qa", "uat"]


def edges_of(commits: DataFrame) -> DataFrame:
    """Distinct ``(repo_id, sha, parent)`` edges."""
    return (
        commits.where(F.col("parent_sha").isNotNull())
        .select("repo_id", "sha", F.col("parent_sha").alias("parent"))
        .distinct()
    )


def nodes_of(commits: DataFrame, refs: DataFrame) -> DataFrame:
    return (
        commits.select("repo_id", "sha")
        .unionByName(commits.where(F.col("parent_sha").isNotNull()).select("repo_id", F.col("parent_sha").alias("sha")))
        .unionByName(refs.select("repo_id", "sha"))
        .distinct()
    )


def segments(commits: DataFrame, refs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(repo_id, sha, seg, off)`` per commit and ``(repo_id, seg, len)`` per segment."""
    edges = edges_of(commits)
    n_parents = edges.groupBy("repo_id", "sha").agg(F.count(F.lit(1)).alias("np"))
    n_children = edges.groupBy("repo_id", F.col("parent").alias("sha")).agg(F.count(F.lit(1)).alias("nc"))
    single = edges.join(n_parents.where(F.col("np") == 1), ["repo_id", "sha"], "left_semi")
    links = single.join(
        n_children.where(F.col("nc") == 1).select("repo_id", F.col("sha").alias("parent")), ["repo_id", "parent"], "left_semi"
    )
    nodes = nodes_of(commits, refs)
    runs = follow(nodes.join(links, ["repo_id", "sha"], "left").select(
        "repo_id", F.col("sha").alias("node"),
        F.coalesce(F.col("parent"), F.col("sha")).alias("jump"),
        F.when(F.col("parent").isNotNull(), 1).otherwise(0).cast("long").alias("dist"),
    ))
    members = runs.select("repo_id", F.col("node").alias("sha"), F.col("jump").alias("seg"), F.col("dist").alias("off"))
    seg_len = store_step(members.groupBy("repo_id", "seg").agg((F.max("off") + 1).alias("len")))
    return members, seg_len


def follow(pointers: DataFrame) -> DataFrame:
    """Follow each ``jump`` to its end, adding up ``dist``; an end points to itself."""
    pointers, moved = store_round(pointers, F.col("jump") != F.col("node"))
    while moved:
        ahead = pointers.select("repo_id", F.col("node").alias("jump"), F.col("jump").alias("_jump"), F.col("dist").alias("_dist"))
        pointers, moved = store_round(pointers.join(ahead, ["repo_id", "jump"], "left").select(
            "repo_id", "node",
            F.coalesce("_jump", "jump").alias("jump"),
            (F.col("dist") + F.coalesce("_dist", F.lit(0))).alias("dist"),
            (F.col("_jump") != F.col("jump")).alias("moved"),
        ), F.col("moved"))
        pointers = pointers.drop("moved")
    return pointers


def segment_links(commits: DataFrame, members: DataFrame) -> DataFrame:
    """``(repo_id, seg, below)``: the segments right below each segment."""
    bottoms = members.where(F.col("off") == 0).select("repo_id", "sha", "seg")
    tops = members.select("repo_id", F.col("sha").alias("parent"), F.col("seg").alias("below"))
    return store_step(
        edges_of(commits).join(bottoms, ["repo_id", "sha"]).join(tops, ["repo_id", "parent"])
        .select("repo_id", "seg", "below").distinct()
    )


def segment_depths(links: DataFrame, seg_len: DataFrame) -> DataFrame:
    """``(repo_id, seg, depth)``: commits on the longest path down from each segment's top."""
    # A row without ``below`` is a path that has ended; the others go on from the top of ``below``.
    own = seg_len.select("repo_id", "seg", F.lit(None).cast("string").alias("below"), F.col("len").alias("longest"))
    onward = links.join(seg_len, ["repo_id", "seg"]).select("repo_id", "seg", "below", F.col("len").alias("longest"))
    is_open = F.col("below").isNotNull()
    paths, more = store_round(own.unionByName(onward), is_open)
    while more:
        ways = paths.groupBy("repo_id", F.col("seg").alias("at")).agg(
            F.count("below").alias("ways"),
            F.max("below").alias("next"),
            F.max(F.when(is_open, F.col("longest"))).alias("to_next"),
            F.max(F.when(~is_open, F.col("longest"))).alias("to_end"),
        ).where("ways < 2").withColumnRenamed("at", "below")
        step = lambda below, longest: F.struct(below.alias("below"), longest.alias("longest"))
        steps = F.when(F.col("ways").isNull(), F.array(step(F.col("below"), F.col("longest")))).otherwise(F.array(
            step(F.col("next"), F.col("longest") + F.col("to_next")),
            step(F.lit(None).cast("string"), F.col("longest") + F.col("to_end")),
        ))
        moved = paths.where(is_open).join(ways, ["repo_id", "below"], "left").select(
            "repo_id", "seg", F.explode(steps).alias("step")
        ).select("repo_id", "seg", "step.*").where(F.col("longest").isNotNull())
        paths, more = store_round(
            paths.where(~is_open).unionByName(moved).groupBy("repo_id", "seg", "below").agg(F.max("longest").alias("longest")),
            is_open,
        )
    return paths.select("repo_id", "seg", F.col("longest").alias("depth"))


def chains(links: DataFrame, seg_len: DataFrame, depths: DataFrame) -> DataFrame:
    """``(repo_id, seg, chain, before, len)``: each segment's chain and the commits of it further down."""
    deepest = links.join(depths.withColumnRenamed("seg", "below"), ["repo_id", "below"]).groupBy("repo_id", "seg").agg(
        F.max_by("below", F.struct("depth", "below")).alias("below")
    )
    deepest = store_step(deepest)
    # Segments above each one, counted over doubling distances.
    above = seg_len.join(deepest, ["repo_id", "seg"], "left").select(
        "repo_id", "seg", F.col("below").alias("jump"), F.lit(1).cast("long").alias("size")
    )
    goes_on = F.col("jump").isNotNull()
    above, more = store_round(above, goes_on)
    while more:
        gained = above.where(goes_on).groupBy("repo_id", F.col("jump").alias("seg")).agg(
            F.sum("size").alias("gained")
        )
        ahead = above.select("repo_id", F.col("seg").alias("jump"), F.col("jump").alias("_jump"))
        above, more = store_round(above.join(ahead, ["repo_id", "jump"], "left").join(gained, ["repo_id", "seg"], "left").select(
            "repo_id", "seg", F.col("_jump").alias("jump"), (F.col("size") + F.coalesce("gained", F.lit(0))).alias("size")
        ), goes_on)
    continued = deepest.join(above.select("repo_id", "seg", "size"), ["repo_id", "seg"]).groupBy("repo_id", "below").agg(
        F.max_by("seg", F.struct("size", "seg")).alias("seg")
    )
    ends = follow(seg_len.join(continued, ["repo_id", "seg"], "left").select(
        "repo_id", F.col("seg").alias("node"), F.coalesce("below", "seg").alias("jump"),
        F.when(F.col("below").isNotNull(), F.col("len")).otherwise(0).alias("dist"),
    )).select("repo_id", F.col("node").alias("seg"), F.col("jump").alias("chain"), "dist")
    last = seg_len.select("repo_id", F.col("seg").alias("chain"), F.col("len").alias("last"))
    return ends.join(last, ["repo_id", "chain"]).join(seg_len, ["repo_id", "seg"]).select(
        "repo_id", "seg", "chain", (F.col("dist") + F.col("last") - F.col("len")).alias("before"), "len"
    )


def reached(tips: DataFrame, members: DataFrame, links: DataFrame, strung: DataFrame) -> DataFrame:
    """``(repo_id, tip, chain, n)``: how many commits of each chain, from its end up, a tip reaches.

    ``tips`` has ``repo_id, tip, sha``. Each round looks only at the part of a
    chain that a tip did not reach before.
    """
    strung = store_step(strung)
    into = strung.select("repo_id", F.col("seg").alias("below"), F.col("chain").alias("into"), (F.col("before") + F.col("len")).alias("upto"))
    crossings = store_step(
        links.join(strung, ["repo_id", "seg"]).join(into, ["repo_id", "below"]).where(F.col("chain") != F.col("into"))
        .groupBy("repo_id", "chain", (F.col("before") + 1).alias("leaves"), "into").agg(F.max("upto").alias("upto"))
    )
    new = F.col("n") > F.col("done")
    found, more = store_round(
        tips.join(members, ["repo_id", "sha"]).join(strung, ["repo_id", "seg"])
        .select("repo_id", "tip", "chain", (F.col("before") + F.col("off") + 1).alias("n"), F.lit(0).cast("long").alias("done")),
        new,
    )
    while more:
        entered = found.where(new).join(crossings, ["repo_id", "chain"]).where("leaves > done AND leaves <= n").select(
            "repo_id", "tip", F.col("into").alias("chain"), F.col("upto").alias("n"), F.lit(0).cast("long").alias("done")
        )
        found, more = store_round(
            found.withColumn("done", F.col("n")).unionByName(entered)
            .groupBy("repo_id", "tip", "chain").agg(F.max("n").alias("n"), F.max("done").alias("done")),
            new,
        )
    return found.drop("done")


def ancestry_depth(commits: DataFrame, refs: DataFrame) -> DataFrame:
    """Per ref: commits in its history and the longest parent chain length."""
    refs = refs.dropDuplicates(["repo_id", "ref"])
    members, seg_len = segments(commits, refs)
    links = segment_links(commits, members)
    depths = segment_depths(links, seg_len)
    tips = refs.select("repo_id", F.col("ref").alias("tip"), "sha")
    counts = reached(tips, members, links, chains(links, seg_len, depths)).groupBy("repo_id", "tip").agg(
        F.sum("n").alias("ancestors")
    )
    # Inside a segment each commit has one parent, so depth falls by one per commit.
    longest = tips.join(members, ["repo_id", "sha"]).join(seg_len, ["repo_id", "seg"]).join(depths, ["repo_id", "seg"]).select(
        "repo_id", "tip", (F.col("depth") - F.col("len") + 1 + F.col("off")).alias("depth")
    )
    return tips.join(counts, ["repo_id", "tip"], "left").join(longest, ["repo_id", "tip"], "left").select(
        "repo_id", F.col("tip").alias("ref"), "sha",
        F.coalesce("ancestors", F.lit(1)).cast("long").alias("ancestors"),
        F.coalesce("depth", F.lit(1)).cast("long").alias("depth"),
    )


def nearest_candidates(repo_ids: DataFrame, commits: DataFrame, refs: DataFrame, candidates: list[str] = CANDIDATES) -> DataFrame:
    """The candidate branch nearest to HEAD per repo: ``repo_id, branch, distance``.

    A candidate resolves to ``origin/NAME`` when present, else ``NAME``.
    Its distance is the number of HEAD's ancestors it does not reach;
    candidates sharing no ancestor with HEAD are skipped, ties go to the
    earlier name.
    """
    # Only the asked-for repositories' history is compressed.
    refs = refs.join(repo_ids, "repo_id", "left_semi").dropDuplicates(["repo_id", "ref"])
    commits = commits.join(repo_ids, "repo_id", "left_semi")
    names = F.array(*[F.lit(c) for c in candidates])
    remote = refs.where(F.col("ref").startswith("origin/")).select(
        "repo_id", F.expr("substring(ref, 8)").alias("name"), F.col("sha").alias("remote_sha")
    )
    local = refs.select("repo_id", F.col("ref").alias("name"), F.col("sha").alias("local_sha"))
    cands = (
        remote.join(local, ["repo_id", "name"], "full_outer")
        .where(F.array_contains(names, F.col("name")))
        .select("repo_id", "name", F.coalesce("remote_sha", "local_sha").alias("sha"))
        .withColumn("rank", F.array_position(names, F.col("name")))
    )
    head = refs.where(F.col("ref") == "HEAD").select("repo_id", "sha")
    tips = head.select("repo_id", F.lit("HEAD").alias("tip"), "sha").unionByName(
        cands.select("repo_id", F.concat(F.lit("c:"), F.col("name")).alias("tip"), "sha")
    ).join(repo_ids, "repo_id", "left_semi")
    members, seg_len = segments(commits, refs)
    links = segment_links(commits, members)
    pieces = reached(tips, members, links, chains(links, seg_len, segment_depths(links, seg_len)))
    h = pieces.where(F.col("tip") == "HEAD").select("repo_id", "chain", F.col("n").alias("ah"))
    c = pieces.where(F.col("tip") != "HEAD").select("repo_id", "tip", "chain", F.col("n").alias("ac"))
    shared = c.join(h, ["repo_id", "chain"]).groupBy("repo_id", "tip").agg(
        F.sum(F.least("ah", "ac")).alias("shared")
    )
    head_size = h.groupBy("repo_id").agg(F.sum("ah").alias("head_size"))
    scored = shared.where(F.col("shared") > 0).join(head_size, "repo_id").select(
        "repo_id", F.expr("substring(tip, 3)").alias("branch"), (F.col("head_size") - F.col("shared")).alias("distance")
    ).join(cands.select("repo_id", F.col("name").alias("branch"), "rank"), ["repo_id", "branch"])
    return scored.groupBy("repo_id").agg(
        F.min_by(F.struct("branch", "distance"), F.struct("distance", "rank")).alias("best")
    ).select("repo_id", F.col("best.branch").alias("branch"), F.col("best.distance").cast("long").alias("distance"))
