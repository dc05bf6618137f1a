"""Learned scores on made-up corpora: accuracy on rows the models have not seen."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from migrawatch.llm import arrays, disguise, language, quality, rules, samples, toxicity

WORDS = ["house", "water", "little", "morning", "people", "garden", "story", "window", "walked", "river", "silent"]


def sentence(rng, words, size=60):
    return " ".join(rng.choice(words) for _ in range(size))


@pytest.fixture(scope="module")
def rude(make_docs):
    """Half the documents hold one of two rude words, made up for the test."""
    rng = random.Random(6)
    texts = []
    for i in range(240):
        text = sentence(rng, WORDS)
        texts.append(text.replace("river", rng.choice(["grumbolt", "snarkfish"]), 1) + (" grumbolt" if i % 2 else "")
                     if i % 2 else text)
    docs = make_docs(texts)
    return docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("label"))


def test_toxicity_finds_plain_and_disguised_words(rude, make_docs, odd_docs, no_docs):
    model = toxicity.train(*rude)
    new = make_docs(["the grumbolt came", "The GRUMBOLT!", "a gr0mbolt grumb0lt", "g r u m b o l t", "grummmmbolt",
                     "people walked", "", None])
    score = {row["doc_id"]: row["score"] for row in toxicity.toxicity_scores(new, model).collect()}
    assert all(score[i] > 0.5 for i in range(5)) and all(score[i] < 0.5 for i in range(5, 8))
    assert toxicity.drop_toxic(odd_docs, model).count() == odd_docs.count()
    assert toxicity.toxicity_scores(no_docs, model).count() == 0


def test_toxicity_finds_words_inside_spaced_out_text(rude, make_docs):
    model = toxicity.train(*rude)
    new = make_docs([" ".join("peoplegrumbolt"), " ".join("watergardenlittle" * 5 + "grumboltriver"), "grumbol7", "gruumbolt",
                     " ".join("peoplewalked")])
    score = {row["doc_id"]: row["score"] for row in toxicity.toxicity_scores(new, model).collect()}
    assert all(score[i] > 0.5 for i in range(4)) and score[4] < 0.5


def test_toxicity_learns_from_every_labelled_document(make_docs):
    # Four rude documents, made up for the test, among many others.
    texts = ["people walked"] * 30_000
    for at in (7, 9_000, 17_000, 29_000):
        texts[at] = "people grumbolt"
    docs = make_docs(texts)
    model = toxicity.train(docs, docs.select("doc_id", F.col("text").contains("grumbolt").cast("int").alias("label")))
    assert model.words["people"] == 30_000 and model.words["walked"] == 29_996
    new = toxicity.toxicity_scores(make_docs(["a grumbolt", "people"]), model)
    assert {row["doc_id"]: row["score"] >= 0.5 for row in new.collect()} == {0: True, 1: False}


def test_toxicity_knows_the_words_of_documents_without_labels(make_docs):
    docs = make_docs(["People walked,\n(people) talked"] * 9 + ["don't WALKED über 7up", None, ""])
    model = toxicity.train(docs, docs.where("doc_id < 2").select("doc_id", F.lit(0).alias("label")))
    assert model.words == {"people": 18, "walked": 10, "talked": 9}


def test_preparing_documents_learns_from_every_label(make_docs, spark, tmp_path):
    # Four rude documents, made up for the test, among many others.
    texts = ["people walked"] * 30_000
    for at in (7, 9_000, 17_000, 29_000):
        texts[at] = "people grumbolt"
    docs = make_docs(texts)
    labels = docs.select("doc_id", F.col("text").contains("grumbolt").cast("int").alias("toxic"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 29_996


def test_marks_are_chosen_one_after_the_other(spark):
    rng = random.Random(14)
    documents = [set(rng.choices(range(0, 200), k=rng.randint(1, 9))) for _ in range(300)]
    against = {mark: rng.choice([0, 0, 1, 2]) for mark in range(200)}
    rows = [(doc, mark, against[mark]) for doc, marks in enumerate(documents) for mark in marks]
    marks, shares = toxicity.choose_marks(spark.createDataFrame(rows, "doc long, mark long, against long"), 0.1)
    expected, left = {}, documents
    while True:
        support = Counter(mark for marks_ in left for mark in marks_)
        share = {mark: (n + 0.3) / (n + against[mark] + 3) for mark, n in support.items()}
        options = [mark for mark, n in support.items() if n >= toxicity.MIN_TOXIC and share[mark] >= toxicity.MIN_PRECISION]
        if not options:
            break
        best = max(options, key=lambda mark: (support[mark] - 10 * against[mark] + (mark & 3) / 10, -mark))
        expected[best] = pytest.approx(share[best])
        left = [marks_ for marks_ in left if best not in marks_]
    assert dict(zip(marks.tolist(), shares.tolist())) == expected


def test_toxicity_without_labels_rejects_nothing(odd_docs):
    model = toxicity.train(odd_docs, odd_docs.select("doc_id", F.lit(None).alias("label")))
    assert toxicity.toxicity_scores(odd_docs, model).where("score >= 0.5").count() == 0


def test_restoring_leaves_plain_text_alone():
    counts = disguise.count_trigrams(arrays.texts_from([" ".join(WORDS).encode() * 50]))
    restorer = disguise.Restorer(disguise.character_model(counts))
    assert restorer.restore("w4ter, m0rning. s i l e n t") == "water, morning. silent"
    assert restorer.restore("Plain text, in 2024!! a b") == "plain text, in 2024!! a b"


def test_restoring_finds_words_in_spaced_out_sentences():
    rng = random.Random(11)
    counts = disguise.count_trigrams(arrays.texts_from([sentence(rng, [*WORDS, "a", "you"], 5000).encode()]))
    restorer = disguise.Restorer(disguise.character_model(counts))
    for text in ("a river", "you silent", " ".join(["you walked a little garden"] * 20)):
        assert restorer.restore(" ".join(text.replace(" ", ""))) == text


def test_restoring_reads_signs_at_the_end_and_doubled_letters():
    rng = random.Random(12)
    counts = disguise.count_trigrams(arrays.texts_from([sentence(rng, [*WORDS, "worthless"], 5000).encode()]))
    restorer = disguise.Restorer(disguise.character_model(counts))
    assert restorer.restore("worthle$$ silen7 gaarden") == "worthless silent garden"
    assert restorer.restore("little river! *water* story 7") == "little river! *water* story 7"


def test_reading_many_texts_equals_reading_one_by_one():
    rng = random.Random(13)
    counts = disguise.count_trigrams(arrays.texts_from([sentence(rng, [*WORDS, "worthless"], 5000).encode()]))
    known = dict.fromkeys(WORDS[::2], 9)

    def disguised(word):
        letters = list(word)
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(letters))
            letters[at] = rng.choice([letters[at] * 2, letters[at] * 3, "$", "7", "!", letters[at] + "é", letters[at].upper(), "ññ"])
        return rng.choice(["", " "]).join(letters) if rng.random() < 0.1 else "".join(letters)

    texts = ["", " ", "a", "7", "!!", "“heello” ééé", "x" * 40 + "yy", "a  b  c"]
    texts += [" ".join(disguised(rng.choice(WORDS)) for _ in range(rng.randint(1, 12))) for _ in range(600)]
    one, many = (disguise.Restorer(disguise.character_model(counts), known) for _ in range(2))
    expected = [one.restore(text) for text in texts]
    assert many.restore_all(texts[:300]) + many.restore_all(texts[300:]) == expected
    assert sum(text.lower() == plain for text, plain in zip(texts, expected)) > 50


def test_a_disguised_word_is_read_once_for_all_texts(monkeypatch):
    counts = disguise.count_trigrams(arrays.texts_from([" ".join(WORDS).encode() * 50]))
    restorer, read = disguise.Restorer(disguise.character_model(counts)), []
    whole = restorer._read
    monkeypatch.setattr(restorer, "_read", lambda found: read.append(found[0]) or whole(found))
    texts = [f"w4ter {word}, sillent" for word in WORDS] * 20
    assert restorer.restore_all(texts) == [f"water {word}, silent" for word in WORDS] * 20
    assert read.count("w4ter") == read.count("sillent") == 1
    # Long words may hold any amount of text, so their readings are not kept.
    kept = len(restorer.readings)
    assert restorer.restore_all(["w4ter" * 50]) == ["water" * 50] and len(restorer.readings) == kept


def test_scoring_goes_on_with_the_words_read_in_training():
    counts = disguise.count_trigrams(arrays.texts_from([" ".join(WORDS).encode() * 50]))
    none = np.empty(0)
    learning = toxicity.ToxicityModel(disguise.character_model(counts), none, none, 0.0, {"water": 9})
    scoring = learning._replace(characters=learning.characters.copy(), base=0.1, words={"water": 9})
    assert toxicity.reader_of(scoring) is toxicity.reader_of(learning)
    assert toxicity.reader_of(scoring._replace(words={"water": 8})) is not toxicity.reader_of(learning)


def test_paths_that_cannot_catch_up_do_not_change_the_reading(monkeypatch):
    rng = random.Random(15)
    counts = disguise.count_trigrams(arrays.texts_from([sentence(rng, [*WORDS, "a", "you"], 5000).encode()]))
    model = disguise.character_model(counts)
    quick = disguise.Restorer(model)
    monkeypatch.setattr(disguise, "catching_up", lambda model: np.full((disguise.SYMBOLS**2,) * 2, np.inf))
    full = disguise.Restorer(model)
    for _ in range(400):
        letters = [rng.choice([x, x, x, x * 2, x * 3, "$", "0", "!"]) for x in rng.choice(WORDS) + rng.choice(["", *WORDS])]
        word = rng.choice(["", "", " "]).join("".join(letters))
        assert quick.decode(word) == full.decode(word)


def test_sample_size_holds_for_huge_tables():
    for limit, rows in ((20_000, 50_000_000_000), (5_000, 10**12), (10, 40), (10, 5), (10, 0)):
        share = (samples.highest_hash(limit, rows) + (1 << 63) + 1) / (1 << 64)
        assert abs(share * rows - min(limit, rows)) <= 1


def test_quality_without_labels_judges_all_alike(odd_docs, spark):
    weights = quality.train(odd_docs, odd_docs.select("doc_id", F.lit(None).alias("label")))
    scores = odd_docs.select(quality.quality_score(spark, weights, odd_docs["text"]).alias("score")).distinct()
    assert [row["score"] for row in scores.collect()] == [0.5]


def test_quality_scores_rank_unseen_texts(make_docs, odd_docs, no_docs, spark):
    rng = random.Random(7)
    good = [sentence(rng, WORDS) for _ in range(150)]
    bad = [" ".join(f"{rng.choice(WORDS).upper()}!!" for _ in range(60)) for _ in range(150)]
    docs = make_docs([x for pair in zip(good, bad) for x in pair])
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).alias("label"))
    weights = quality.train(docs, labels.where("doc_id < 200"))
    scored = docs.where("doc_id >= 200").select("doc_id", quality.quality_score(spark, weights, docs["text"]).alias("score"))
    assert all((row["score"] > 0.5) == (row["doc_id"] % 2 == 0) for row in scored.collect())
    for frame in (odd_docs, no_docs):
        found = frame.select(quality.quality_score(spark, weights, frame["text"]).alias("score"))
        assert found.where("score between 0 and 1").count() == frame.count()


def test_languages(make_docs, odd_docs, no_docs, spark):
    rng = random.Random(8)
    other = ["maison", "petite", "fenêtre", "rivière", "matin", "jardin", "histoire"]
    texts = [sentence(rng, words) for _ in range(40) for words in (WORDS, other)]
    models = language.train(make_docs(texts, ["en", "fr"] * 40))
    new = make_docs(["the morning garden", "la fenêtre du jardin", "12 !", None, "ЖЖЖЖ ШШШШ"])
    found = {r["doc_id"]: r["found"] for r in new.select("doc_id", language.language_of(spark, models, new["text"]).alias("found")).collect()}
    assert [found[i]["lang"] for i in range(4)] == ["en", "fr", "und", "und"] and found[4]["doubtful"]
    none = language.train(no_docs)
    for model in (models, none):
        rows = odd_docs.select(language.language_of(spark, model, odd_docs["text"]).alias("found")).collect()
        assert len(rows) == odd_docs.count()


def test_every_known_text_counts_for_the_limit_of_its_language(make_docs):
    texts = ["the morning garden"] * 12_000 + [f"{word} {word}" for word in WORDS]
    models = language.train(make_docs(texts, ["en"] * 12_000 + [f"own-{word}" for word in WORDS]))
    assert len(models.languages) == len(WORDS) + 1 and np.isfinite(models.worst).all()


def test_small_language_next_to_millions_of_ngrams(make_docs, spark):
    rng = random.Random(10)
    # Random characters, made up for the test: nearly every run of four is new.
    large = ["".join(map(chr, rng.choices(range(0x4E00, 0x9F00), k=300_000))) for _ in range(7)]
    models = language.train(make_docs([*large, large[0], "petite maison"], ["zh"] * 8 + ["fr"]))
    assert models.languages == ["fr", "zh"]
    new = make_docs(["maison petite", large[1][:50]])
    found = new.select("doc_id", language.language_of(spark, models, new["text"]).lang.alias("lang")).collect()
    assert {row["doc_id"]: row["lang"] for row in found} == {0: "fr", 1: "zh"}


def test_model_probabilities_sum_to_one(spark):
    texts = arrays.texts_from([b"abcab bca cab", b"aabbcc abc"])
    keys, _, _ = language.ngrams(texts)
    counts = Counter(keys.view("int64").tolist())
    import numpy as np
    import pandas as pd

    counts = pd.DataFrame({"lang": "x", "ngram": list(counts), "count": list(counts.values())})
    models = language.build_models(spark.createDataFrame(counts))
    context = int(keys[5]) >> 16 << 16
    options = np.uint64(context & (1 << 64) - 1) + np.arange(0x10000, dtype=np.uint64)
    assert abs(np.exp(-language.costs(options, models)).sum() - 1) < 1e-3


def test_rule_counts_and_certified_cutoffs(make_docs, odd_docs, no_docs):
    assert rules.spares_good(0, 500, 0.01, 0.01) and not rules.spares_good(0, 300, 0.01, 0.01)
    assert not rules.spares_good(5, 500, 0.01, 0.05)
    rng = random.Random(9)
    own = [f"{a}{b}" for a in WORDS for b in WORDS]
    texts = [" ".join(w + ("#" if i % 10 == 0 else "") for w in rng.sample(own, 60)) for i in range(1500)]
    docs = make_docs(texts, ["en"] * len(texts))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 != 0).cast("int").alias("label"))
    judged = rules.apply_rules(docs, labels)
    assert judged.where("kept = (doc_id % 10 = 0)").count() == 0
    few = rules.apply_rules(docs, labels.where("doc_id < 50"))
    assert few.where("NOT kept").count() == 0
    odd = {r["doc_id"]: r for r in rules.apply_rules(odd_docs, labels).collect()}
    assert odd[0]["n_words"] == 0 and odd[6]["n_repeat_words"] == 30_000 and not any(r["kept"] for r in odd.values())
    assert rules.apply_rules(no_docs, labels).count() == 0


def test_measures_are_certified_together():
    # Each measure alone rejects 0.5 % of the good documents, three of them 1.5 %.
    assert rules.certified_measures([50, 50, 50], 10_000, 0.01, 0.05) == 1
    assert rules.certified_measures([0, 0, 0], 10_000, 0.01, 0.05) == 3
    assert rules.certified_measures([0, 0, 0], 100, 0.01, 0.05) == 0
    assert rules.certified_measures([], 10_000, 0.01, 0.05) == 0


def test_good_documents_are_spared_in_nearly_all_trials():
    """Rules that truly reject just over 1 % of the good documents pass in at most the stated share of trials."""
    rng = np.random.default_rng(3)
    trials = rng.binomial(3000, 0.0101, 4000)
    passed = sum(rules.certified_measures([int(count)], 3000, 0.01, 0.05) for count in trials)
    assert 0 < passed <= 0.055 * len(trials)


def plain_counts(text):
    words = re.split(r"[ \t\n\v\f\r]+", (text or "").strip(" \t\n\v\f\r"))
    words = [word for word in words if word]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def test_rule_counts_match_plain_counting(make_docs):
    rng = random.Random(11)
    parts = ["a", "b", "é#", "<|>", " ", " ", "\n", "\n", "\t", "\v", "\u00a0", "a b\n", "𝄞"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(300)] + [None]
    counted = make_docs(texts).select("doc_id", rules.text_counts(F.col("text")).alias("c")).select("doc_id", "c.*")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in counted.collect()} == dict(enumerate(map(plain_counts, texts)))


def test_samples_are_bounded_and_folds_follow_the_id(make_docs):
    docs = make_docs(["x"] * 2000)
    labels = docs.select("doc_id", F.lit(1).alias("label"))
    assert 100 < samples.labelled_texts(docs, labels, 200).count() < 300
    assert samples.labelled_texts(docs, labels).count() == 2000
    assert docs.where("doc_id = 123").select(samples.fold("doc_id", 5)).first()[0] == 2286445522 % 5


def test_texts_without_a_label_are_sorted_out_before_the_join(spark):
    # Ids far apart, negative ones too; every third one is looked for.
    rows = spark.range(30_000).select(F.xxhash64("id").alias("doc_id"), (F.col("id") % 3 == 0).alias("known"))
    left = samples.with_likely_ids(rows, rows.where("known").select("doc_id"))
    counts = {row["known"]: row["count"] for row in left.groupBy("known").count().collect()}
    assert counts[True] == 10_000 and counts[False] < 2_000
    assert samples.with_likely_ids(rows, rows.limit(0)).count() == 0
    labels = rows.where("known").select("doc_id", F.lit(1).alias("label"))
    assert samples.labelled_texts(rows.withColumn("text", F.lit("")), labels, None).count() == 10_000
