import pytest

# Nulls, empty and blank texts, repeats and a long text, each with a column that
# operators use internally under the same name.
ODD_TEXTS = [None, "", " \n\t\n", "one", "Same words here\nagain", "Same words here\nagain", "x " * 30_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, text, None if i % 3 else "en", "key", i) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[4], (None, "no id", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, rank long")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, lang=None):
        langs = lang or [None] * len(texts)
        return spark.createDataFrame(
            list(zip(range(len(texts)), texts, langs)), "doc_id long, text string, lang string"
        )

    return make
