"""Commit-graph measures against a plain graph walk."""

import os
from collections import defaultdict
from functools import lru_cache

import pandas as pd
import pytest

from migrawatch.operators import lineage
from migrawatch.plans import lineage as lineage_plans


def walk(commits: pd.DataFrame):
    parents = defaultdict(set)
    for r in commits.itertuples(index=False):
        if r.parent_sha is not None and not pd.isna(r.parent_sha):
            parents[(r.repo_id, r.sha)].add((r.repo_id, r.parent_sha))

    def ancestors(node):
        seen, stack = {node}, [node]
        while stack:
            for p in parents.get(stack.pop(), ()):
                if p not in seen:
                    seen.add(p)
                    stack.append(p)
        return seen

    @lru_cache(maxsize=None)
    def depth(node):
        ps = parents.get(node, ())
        return 1 + max((depth(p) for p in ps), default=0)

    return ancestors, depth


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_ancestry_depth_matches_walk(spark, folder):
    import sys
    sys.setrecursionlimit(100_000)
    commits = pd.read_parquet(os.path.join(folder, "commits.parquet"))
    refs = pd.read_parquet(os.path.join(folder, "git_refs.parquet")).drop_duplicates(["repo_id", "ref"])
    ancestors, depth = walk(commits)
    want = sorted(
        (r.repo_id, r.ref, r.sha, len(ancestors((r.repo_id, r.sha))), depth((r.repo_id, r.sha)))
        for r in refs.itertuples(index=False)
    )
    got = sorted(tuple(x) for x in lineage_plans.commit_ancestry_depth(spark, folder).collect())
    assert got == want


def test_nearest_candidate_matches_walk(spark, folder):
    commits = pd.read_parquet(os.path.join(folder, "commits.parquet"))
    refs = pd.read_parquet(os.path.join(folder, "git_refs.parquet")).drop_duplicates(["repo_id", "ref"])
    ancestors, _ = walk(commits)
    by_repo = defaultdict(dict)
    for r in refs.itertuples(index=False):
        by_repo[r.repo_id][r.ref] = r.sha
    want = {}
    for repo, rs in by_repo.items():
        if "HEAD" not in rs:
            continue
        head = ancestors((repo, rs["HEAD"]))
        best = None
        for name in lineage.CANDIDATES:
            sha = rs.get("origin/" + name, rs.get(name))
            if sha is None:
                continue
            cand = ancestors((repo, sha))
            if not head & cand:
                continue
            d = len(head - cand)
            if best is None or d < best[1]:
                best = (name, d)
        if best:
            want[repo] = best
    spark_refs = spark.read.parquet(os.path.join(folder, "git_refs.parquet"))
    spark_commits = spark.read.parquet(os.path.join(folder, "commits.parquet"))
    ids = spark_refs.select("repo_id").distinct()
    got = {r.repo_id: (r.branch, r.distance) for r in lineage.nearest_candidates(ids, spark_commits, spark_refs).collect()}
    assert got == want


def test_merges_and_unrelated_roots(spark):
    # a - b - c - d (main), b - x - y (develop), merge m of d and y (HEAD), lone root z (qa)
    edges = [
        ("b", "a"), ("c", "b"), ("d", "c"), ("x", "b"), ("y", "x"), ("m", "d"), ("m", "y"), ("a", None), ("z", None),
    ]
    commits = spark.createDataFrame(
        [(1, s, p) for s, p in edges], "repo_id long, sha string, parent_sha string"
    )
    refs = spark.createDataFrame(
        [(1, "HEAD", "m"), (1, "main", "d"), (1, "origin/develop", "y"), (1, "develop", "x"), (1, "qa", "z")],
        "repo_id long, ref string, sha string",
    )
    depth = {r.ref: (r.ancestors, r.depth) for r in lineage.ancestry_depth(commits, refs).collect()}
    assert depth == {"HEAD": (7, 5), "main": (4, 4), "origin/develop": (4, 4), "develop": (3, 3), "qa": (1, 1)}
    best = lineage.nearest_candidates(spark.createDataFrame([(1,)], "repo_id long"), commits, refs).collect()
    # main misses m, x, y (3); origin/develop misses m, c, d (3): a tie goes to the earlier name.
    assert [(r.branch, r.distance) for r in best] == [("main", 3)]


def test_long_row_of_merged_branches(spark):
    # Each merge m{i} joins a main commit a{i} and a branch commit b{i}, both on top of m{i-1}.
    n = 300
    edges = [("m0", None)]
    for i in range(1, n + 1):
        edges += [(f"a{i}", f"m{i - 1}"), (f"b{i}", f"m{i - 1}"), (f"m{i}", f"a{i}"), (f"m{i}", f"b{i}")]
    commits = spark.createDataFrame([(1, s, p) for s, p in edges], "repo_id long, sha string, parent_sha string")
    refs = spark.createDataFrame(
        [(1, "HEAD", f"m{n}"), (1, "main", f"a{n}"), (1, "qa", "b200")], "repo_id long, ref string, sha string"
    )
    got = {r.ref: (r.ancestors, r.depth) for r in lineage.ancestry_depth(commits, refs).collect()}
    assert got == {"HEAD": (3 * n + 1, 2 * n + 1), "main": (3 * n - 1, 2 * n), "qa": (599, 400)}
