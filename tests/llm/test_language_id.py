"""Held-out accuracy on made-up sentences, and odd texts."""

from boardlens.llm import language_id

WORDS = {"en": "the of and with that this water house green never",
         "de": "der und nicht eine wasser haus grün niemals über schon",
         "fr": "le et une dans maison eau verte jamais déjà être"}


def sentences(lang, n):
    words = WORDS[lang].split()
    return [" ".join(words[(i * k + k) % len(words)] for k in range(4 + i % 5)) for i in range(n)]


def frame(spark, rows):
    return spark.createDataFrame(rows, "text string, lang string, score string")


def predict(spark, model, texts):
    df = frame(spark, [(t, None, None) for t in texts])
    found = df.select("text", language_id.language(spark, model, "text").alias("found")).collect()
    return [(r.text, r.found.lang, r.found.score) for r in found]


def test_accuracy_and_odd_rows(spark):
    rows = [(t, lang, None) for lang in WORDS for t in sentences(lang, 40)]
    model = language_id.learn(frame(spark, [*rows, (None, "en", None), ("text", None, None)]))
    assert model.languages == sorted(WORDS)
    fresh = {t.upper(): lang for lang in WORDS for t in (" ".join(s.split()[::-1])
                                                        for s in sentences(lang, 90)[40:])}
    found = predict(spark, model, [*fresh])
    right = sum(fresh[text] == lang for text, lang, _ in found)
    assert right >= 0.95 * len(fresh)
    assert all(0 <= score <= 1 for *_, score in found)
    odd = predict(spark, model, [None, "", "123 !?", "the water " * 60_000, "日本語", "é"])
    assert [x[1] for x in odd[:4]] == ["und", "und", "und", "en"]
    assert all(lang in WORDS for _, lang, _ in odd[3:])


def test_same_scores_alone_and_in_a_batch(spark):
    model = language_id.learn(frame(spark, [(t, lang, None) for lang in WORDS
                                            for t in sentences(lang, 10)]))
    texts = ["the house", "x", "eau verte"]
    together = model.scores(texts)
    for i, text in enumerate(texts):
        assert abs(model.scores([text])[0] - together[i]).max() < 1e-6


def test_nothing_learned(spark):
    model = language_id.learn(frame(spark, []))
    assert predict(spark, model, ["the house"]) == [("the house", "und", 0.0)]
