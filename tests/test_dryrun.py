"""The dry run against a row-by-row simulation of the change log."""

import os
from collections import Counter

import pandas as pd
import pytest

from migrawatch.operators import changes as ch
from migrawatch.plans import dryrun
from migrawatch.sources.tables import IMAGE_COLUMNS, SCHEMAS

from compare import spark_rows, _norm


def _img(d):
    """A row image; a missing image is a row of nulls."""
    if d is None:
        return tuple(None for _ in IMAGE_COLUMNS)
    return tuple(_norm(d[c]) for c in IMAGE_COLUMNS)


def simulate(folder):
    base = pd.read_parquet(os.path.join(folder, "accounts.parquet"))
    log = pd.read_parquet(os.path.join(folder, "account_changes.parquet"))
    log = log.drop_duplicates(subset=["seq"]).sort_values("seq")
    table = {r.account_id: _img(r._asdict()) for r in base.itertuples(index=False)}
    start = dict(table)
    history = []
    for r in log.itertuples(index=False):
        k, op = r.account_id, r.op
        exists = k in table
        conflict = (op == "INSERT" and exists) or (op in ("UPDATE", "DELETE") and not exists)
        before = table.get(k)
        if not conflict:
            if op == "DELETE":
                del table[k]
            else:
                table[k] = _img(r.after)
        history.append((r, conflict, before))
    return start, table, history


def state_rows(table):
    return sorted(((k, *v) for k, v in table.items()), key=repr)


def at(start, history, t):
    table = dict(start)
    for r, conflict, _ in history:
        if r.seq > t or conflict:
            continue
        if r.op == "DELETE":
            del table[r.account_id]
        else:
            table[r.account_id] = _img(r.after)
    return table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_apply_matches_simulation(spark, folder):
    _, final, _ = simulate(folder)
    assert spark_rows(dryrun.apply_changes(spark, folder)) == state_rows(final)


def test_conflicts_match_simulation(spark, folder):
    _, _, history = simulate(folder)
    expected = sorted(
        (r.seq, r.account_id, r.op, r.tag, "KEY_EXISTS" if r.op == "INSERT" else "KEY_MISSING")
        for r, c, _ in history if c
    )
    got = sorted(tuple(x) for x in dryrun.change_conflicts(spark, folder).collect())
    assert got == expected


def test_rollback_and_verify_match_simulation(spark, folder):
    start, final, history = simulate(folder)
    t = max(r.seq for r, _, _ in history if r.tag == dryrun.ROLLBACK_TAG)
    table = dict(final)
    for r, conflict, _ in sorted(history, key=lambda h: -h[0].seq):
        if r.seq <= t or conflict or r.undo_op is None:
            continue
        if r.undo_op == "DELETE":
            table.pop(r.account_id, None)
        else:
            table[r.account_id] = _img(r.undo_after)
    assert spark_rows(dryrun.rollback_to_tag(spark, folder)) == state_rows(table)
    expected = Counter(state_rows(at(start, history, t)))
    actual = Counter(state_rows(table))
    want = sorted(
        [("missing", *row, n) for row, n in (expected - actual).items()]
        + [("unexpected", *row, n) for row, n in (actual - expected).items()],
        key=repr,
    )
    assert spark_rows(dryrun.verify_roundtrip(spark, folder)) == want


def test_undo_log_check_matches_simulation(spark, folder):
    _, _, history = simulate(folder)
    want = []
    for r, conflict, before in history:
        inv = {"INSERT": "DELETE", "UPDATE": "UPDATE", "DELETE": "INSERT"}[r.op]
        inv_img = None if r.op == "INSERT" else before
        if conflict:
            o = "NOT_APPLIED"
        elif r.undo_op is None:
            o = "MISSING"
        elif r.undo_op != inv:
            o = "WRONG_OP"
        elif (r.undo_after is not None if inv_img is None else _img(r.undo_after) != inv_img):
            o = "WRONG_IMAGE"
        else:
            o = "OK"
        want.append((r.seq, r.account_id, r.op, o))
    got = sorted(tuple(x) for x in dryrun.undo_log_check(spark, folder).collect())
    assert got == sorted(want)


def test_state_at_tag_matches_simulation(spark, folder):
    start, _, history = simulate(folder)
    tags = {}
    for r, _, _ in history:
        if r.tag is not None:
            tags[r.tag] = max(tags.get(r.tag, r.seq), r.seq)
    want = []
    for tag, t in tags.items():
        table = at(start, history, t)
        status_i = IMAGE_COLUMNS.index("status") + 1
        bal_i = IMAGE_COLUMNS.index("balance_cents") + 1
        rows = state_rows(table)
        want.append((
            tag, t, len(rows),
            sum(1 for x in rows if x[status_i] == "ACTIVE"),
            sum(x[bal_i] or 0 for x in rows),
        ))
    got = sorted(tuple(x) for x in dryrun.state_at_tag(spark, folder).collect())
    assert got == sorted(want)


def test_version_history_matches_simulation(spark, folder):
    _, _, history = simulate(folder)
    applied = [(r, before) for r, c, before in history if not c]
    want = []
    per_key = {}
    for r, before in applied:
        per_key.setdefault(r.account_id, []).append((r, before))
    bal_i = IMAGE_COLUMNS.index("balance_cents")
    for k, items in per_key.items():
        for i, (r, before) in enumerate(items):
            nxt = items[i + 1][0].seq if i + 1 < len(items) else None
            bb = before[bal_i] if before is not None else None
            ba = None if r.op == "DELETE" else _img(r.after)[bal_i]
            want.append((k, r.seq, i + 1, r.op, nxt, bb, ba))
    got = sorted(tuple(x) for x in dryrun.row_version_history(spark, folder).collect())
    assert got == sorted(want, key=lambda x: (x[0], x[1]))


def test_small_buckets_give_the_same_scan(spark):
    """Scans split into many buckets per key agree with a single bucket."""
    base = spark.createDataFrame([(1, "a", 10)], "k long, name string, balance_cents long")
    rows = [
        (s, None, op, 1, (f"n{s}", s), None, None)
        for s, op in enumerate(["UPDATE", "DELETE", "UPDATE", "INSERT", "INSERT", "UPDATE", "DELETE", "DELETE"])
    ]
    schema = (
        "seq long, tag string, op string, k long, after struct<name:string,balance_cents:long>, "
        "undo_op string, undo_after struct<name:string,balance_cents:long>"
    )
    log = spark.createDataFrame(rows, schema)
    wide = ch.classify_changes(base, log, "k").select("seq", "conflict").orderBy("seq").collect()
    narrow = ch.classify_changes(base, log, "k", bucket_width=2).select("seq", "conflict").orderBy("seq").collect()
    assert wide == narrow
    assert [r.conflict for r in wide] == [False, False, True, False, True, False, False, True]


def test_unknown_tag_fails(spark, folder):
    with pytest.raises(ValueError, match="unknown release tag"):
        dryrun.rollback_to_tag(spark, folder, tag="no-such-tag")


def test_written_dry_run_reads_back(spark, folder, scratch_dir):
    summary = dryrun.run_dry_run(spark, folder, scratch_dir).collect()
    assert len(summary) == 1
    assert summary[0].status in ("PASSED", "FAILED")
    assert spark.read.parquet(os.path.join(scratch_dir, "applied")).count() == dryrun.apply_changes(spark, folder).count()
    assert SCHEMAS["accounts"].fieldNames() == spark.read.parquet(os.path.join(scratch_dir, "applied")).columns


@pytest.mark.parametrize("tag", [None, "first", "last"])
def test_reverted_release_matches_simulation(spark, folder, scratch_dir, tag):
    start, final, history = simulate(folder)
    ends = {}
    for r, _, _ in history:
        if isinstance(r.tag, str):
            ends[r.tag] = max(ends.get(r.tag, 0), r.seq)
    ordered = sorted(ends, key=ends.get)
    tag = {None: dryrun.ROLLBACK_TAG, "first": ordered[0], "last": ordered[-1]}[tag]
    after = max((end for other, end in ends.items() if other != tag and end < ends[tag]), default=None)
    touched, later = {}, set()
    for r, conflict, before in history:
        if conflict:
            continue
        if r.seq > ends[tag]:
            later.add(r.account_id)
        elif after is None or r.seq > after:
            touched.setdefault(r.account_id, []).append(before)
    balance = IMAGE_COLUMNS.index("balance_cents")
    table, rows = dict(final), []
    for account, befores in touched.items():
        outcome = "BLOCKED" if account in later else "RESTORED" if befores[0] else "REMOVED"
        if outcome != "BLOCKED":
            table.pop(account, None)
        if outcome == "RESTORED":
            table[account] = befores[0]
        rows.append((account, outcome, len(befores), table[account][balance] if account in table else None))
    assert spark_rows(dryrun.run_revert_release(spark, folder, scratch_dir, tag)) == sorted(rows, key=repr)
    assert spark_rows(spark.read.parquet(os.path.join(scratch_dir, "reverted"))) == state_rows(table)
    blocked = {r.account_id for r in spark.read.parquet(os.path.join(scratch_dir, "blocked")).collect()}
    assert blocked == {row[0] for row in rows if row[1] == "BLOCKED"}


def test_reverting_an_unknown_release_fails(spark, folder):
    with pytest.raises(ValueError, match="unknown release tag"):
        dryrun.revert_release(spark, folder, "rel-none")


def test_squashed_log_has_the_same_effect_and_an_exact_undo(spark, folder, scratch_dir):
    start, final, history = simulate(folder)
    applied = Counter(r.account_id for r, conflict, _ in history if not conflict)
    returned = dryrun.run_squash_change_log(spark, folder, scratch_dir).collect()
    assert {r.account_id: r.changes for r in returned} == {
        k: n for k, n in applied.items() if start.get(k) != final.get(k)
    }

    def carry_out(table, rows):
        for row in rows:
            assert (row.account_id in table) == (row.op != "INSERT")
            if row.op == "DELETE":
                del table[row.account_id]
            else:
                table[row.account_id] = _img(row.after)

    table = dict(start)
    carry_out(table, spark.read.parquet(os.path.join(scratch_dir, "squashed")).collect())
    assert state_rows(table) == state_rows(final)
    carry_out(table, spark.read.parquet(os.path.join(scratch_dir, "squashed_undo")).collect())
    assert state_rows(table) == state_rows(start)
