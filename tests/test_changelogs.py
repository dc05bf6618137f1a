"""First tag, orphans and include closure on made-up changelog trees."""

from migrawatch.operators import changelog

M = "src/main/resources/db/schema/master-changelog/"
S = "src/main/resources/db/schema/"


def _master(*includes):
    inc = "".join(f'<include file="{i}"/>' for i in includes)
    return f'<databaseChangeLog xmlns="http://example.invalid/ns">{inc}</databaseChangeLog>'


def _log(*tags):
    sets = "".join(f'<changeSet id="{i}"><tagDatabase tag="{t}"/></changeSet>' for i, t in enumerate(tags))
    return f"<databaseChangeLog>{sets}</databaseChangeLog>"


def test_first_tag_reasons(spark):
    rows = [
        (1, "pom.xml", "<project/>"),
        (2, M + "master.xml", "<databaseChangeLog><include file="),
        (3, M + "master.xml", _master()),
        (4, M + "master.xml", _master("src/main/resources/db/schema/none.xml")),
        (5, M + "master.xml", _master("src\\main\\resources\\db\\schema\\bad.xml")),
        (5, S + "bad.xml", "<databaseChangeLog><changeSet>"),
        (6, M + "master.xml", _master("src/main/resources/db/schema/./empty.xml")),
        (6, S + "empty.xml", _log("")),
        (7, M + "b.xml", _master(S + "late.xml")),
        (7, M + "a.XML", _master("src/main/resources/db/other/../schema/r1.xml", S + "late.xml")),
        (7, S + "r1.xml", _log("", "100", "200")),
        (7, S + "late.xml", _log("999")),
        (8, M + "sub/deeper.xml", _master(S + "r1.xml")),
    ]
    tree = spark.createDataFrame(rows, "repo_id long, path string, content string")
    got = {r.repo_id: (r.tag, r.reason) for r in changelog.first_tag(tree).collect()}
    assert got == {
        1: (None, "NO_MASTER"),
        2: (None, "BAD_MASTER"),
        3: (None, "NO_INCLUDES"),
        4: (None, "INCLUDE_MISSING"),
        5: (None, "BAD_INCLUDE"),
        6: (None, "NO_TAG"),
        7: ("100", None),
        8: (None, "NO_MASTER"),
    }
