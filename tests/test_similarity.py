"""Near-duplicate scripts and role closure against direct computations."""

import itertools
import os
import random
import re

import pandas as pd
from pyspark.sql import functions as F

from migrawatch.operators import catalog, similarity


def _shingles(text):
    words = [w.lower() for w in re.findall(r"[A-Za-z0-9_]+", text)]
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def brute_pairs(rows, threshold=0.8):
    scripts = {}
    for repo, path, content in rows:
        if path.lower().endswith(".sql") and content is not None:
            scripts[(repo, path)] = content
    out = set()
    for (ka, ca), (kb, cb) in itertools.combinations(sorted(scripts.items()), 2):
        if ca == cb:
            continue
        sa, sb = _shingles(ca), _shingles(cb)
        if len(sa) < 5 or len(sb) < 5:
            continue
        j = len(sa & sb) / len(sa | sb)
        if j >= threshold:
            out.add((*ka, *kb, round(j, 9)))
    return out


def test_near_duplicates_on_made_up_scripts(spark):
    base = " ".join(f"col{i} integer not null," for i in range(40))
    rows = [
        (1, "a.sql", f"CREATE TABLE t ({base} x int);"),
        (2, "b.sql", f"create table t ({base} y int);"),
        (3, "c.SQL", f"CREATE TABLE t ({base} x int);"),
        (4, "d.sql", "something else entirely with few words here and there"),
        (5, "e.sql", f"CREATE TABLE u ({base.replace('integer', 'bigint')} x int);"),
        (6, "f.txt", f"CREATE TABLE t ({base} y int);"),
    ]
    tree = spark.createDataFrame(rows, "repo_id long, path string, content string")
    got = {(r.repo_id_a, r.path_a, r.repo_id_b, r.path_b, round(r.similarity, 9))
           for r in similarity.near_duplicates(tree).collect()}
    assert got == brute_pairs(rows)
    assert (1, "a.sql", 2, "b.sql") in {g[:4] for g in got}


def test_near_duplicates_on_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    files = pd.read_parquet(os.path.join(folder, "repo_files.parquet"))
    files = files[files.origin == "tree"].drop_duplicates(["repo_id", "path"])
    rows = [(r.repo_id, r.path, r.content) for r in files.itertuples(index=False)]
    tree = spark.read.parquet(os.path.join(folder, "repo_files.parquet")).where("origin = 'tree'")
    got = {(r.repo_id_a, r.path_a, r.repo_id_b, r.path_b, round(r.similarity, 9))
           for r in similarity.near_duplicates(tree).collect()}
    want = brute_pairs(rows)
    assert got <= want
    assert len(got) >= 0.9 * len(want)


def test_scripts_from_one_template_are_compared_only_if_similar(spark):
    rng = random.Random(5)
    shared = " ".join(f"col{i} integer not null," for i in range(12))
    rows = []
    for i in range(150):
        own = [f"own{i}_{k}" for k in range(rng.choice([2, 25]))]
        rows.append((i, "a.sql", f"create table t ({shared} {' '.join(own)});"))
        if i % 10 == 0:
            rows.append((i, "b.sql", f"create table t ({shared} {' '.join(own[:-1])} é);"))
    tree = spark.createDataFrame(rows, "repo_id long, path string, content string")
    got = {(r.repo_id_a, r.path_a, r.repo_id_b, r.path_b, round(r.similarity, 9))
           for r in similarity.near_duplicates(tree).collect()}
    assert got == brute_pairs(rows)
    contents = tree.select(F.encode(F.concat_ws("/", "repo_id", "path"), "utf-8").alias("cid"), "content")
    first = similarity.first_shingles(contents, similarity.count_shingles(contents), 0.8)
    assert len(got) <= similarity.similar_candidates(first, 0.8).count() <= 1.1 * len(got)


def test_role_closure_follows_chains_and_cycles(spark):
    rows = [
        (1, "a.sql", "GRANT r1 TO u1; grant r2, r3 to group r1;\\nGRANT SELECT ON t TO u9;"),
        (1, "b.sql", "GRANT u1 TO r3"),
        (2, "a.sql", "GRANT x TO y"),
    ]
    tree = spark.createDataFrame(rows, "repo_id long, path string, content string")
    got = {(r.repo_id, r.member, r.role): r.hops for r in catalog.role_closure(catalog.role_grants(tree)).collect()}
    assert got[(1, "u1", "r1")] == 1
    assert got[(1, "u1", "r2")] == 2 and got[(1, "u1", "r3")] == 2
    assert got[(1, "u1", "u1")] == 3 and got[(1, "r3", "r3")] == 3
    assert got[(2, "y", "x")] == 1
    assert all(k[2] != "SELECT" for k in got)
