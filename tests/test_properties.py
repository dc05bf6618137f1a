"""Properties of the dry run on generated change logs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from migrawatch.operators import changes as ch

SCHEMA_BASE = "k long, name string, balance_cents long"
SCHEMA_LOG = (
    "seq long, tag string, op string, k long, after struct<name:string,balance_cents:long>, "
    "undo_op string, undo_after struct<name:string,balance_cents:long>"
)

logs = st.lists(
    st.tuples(st.sampled_from(["INSERT", "UPDATE", "DELETE"]), st.integers(0, 4), st.integers(-50, 50)),
    min_size=1, max_size=25,
)
bases = st.sets(st.integers(0, 4), max_size=4)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(base_keys=bases, entries=logs, width=st.sampled_from([1, 3, 1 << 17]))
def test_derived_undo_restores_the_base(spark, base_keys, entries, width):
    base = spark.createDataFrame([(k, f"n{k}", k * 10) for k in sorted(base_keys)], SCHEMA_BASE)
    rows = [(i, None, op, k, None if op == "DELETE" else (f"v{i}", b), None, None) for i, (op, k, b) in enumerate(entries)]
    log = spark.createDataFrame(rows, SCHEMA_LOG)
    classified = ch.classify_changes(base, log, "k", bucket_width=width)
    applied = ch.state_from(base, classified, "k")
    undo = ch.derived_undo(classified, "k")
    as_supplied = classified.drop("undo_op", "undo_after").join(
        undo.select("seq", "undo_op", "undo_after"), "seq", "left"
    )
    restored = ch.rollback(applied, as_supplied, "k", after_seq=-1)
    assert sorted(map(tuple, restored.collect())) == sorted(map(tuple, base.collect()))
    assert ch.multiset_diff(base, restored).count() == 0


line = st.one_of(
    st.builds(lambda k, v: f"{k}={v}", st.sampled_from(["url", "username", "password", "driver", "other", " url "]),
              st.text(alphabet="abc:/=. ", max_size=8)),
    st.sampled_from(["", "# comment", "! bang", "no separator", "key: value", "\r"]),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(line, max_size=8), final_newline=st.booleans())
def test_patching_properties_twice_equals_once(spark, lines, final_newline):
    from migrawatch.operators import config

    text = "\n".join(lines) + ("\n" if final_newline and lines else "")
    # Made-up connection values for the test.
    run = spark.createDataFrame(
        [(1, 1, "db", 5432, "", 0, "user", "pw", "app", ["pw"])],
        "run_id long, repo_id long, db_host string, db_port int, alias_host string, alias_port int, "
        "db_user string, db_password string, db_name string, secrets array<string>",
    )

    def patch(content):
        files = spark.createDataFrame([(1, content)], "repo_id long, content string")
        return config.patched_files(run, files, config.read_config(files)).first().content

    once = patch(text)
    assert patch(once) == once
    assert once.endswith("\n")
