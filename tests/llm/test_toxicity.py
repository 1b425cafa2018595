"""Learning on sentences made up for the test, and the grammar's context rules."""

import pytest

from boardlens.llm import toxicity

CALM = ["the river runs slowly", "green houses stand here", "we walked along the shore",
        "bread and cheese for lunch"]


@pytest.fixture(scope="module")
def grammar(spark):
    docs = [(i, f"{CALM[i % 4]} number {i}. " * 3) for i in range(200)]
    docs = [(i, t + (f"you are a blockhead. such blockheads, {CALM[i % 3]}" if i % 5 == 0 else ""))
            for i, t in docs] + [(900, None), (901, "")]
    labels = [(i, int(i % 5 == 0)) for i in range(200)] + [(900, 0), (901, None), (None, 1), (999, 1)]
    return toxicity.learn(spark.createDataFrame(docs, "doc_id long, text string"),
                          spark.createDataFrame(labels, "doc_id long, toxic int"))


def score(spark, grammar, texts):
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, score int")
    return [r.found for r in df.select(
        toxicity.toxicity(spark, grammar, "text").alias("found")).collect()]


def test_learned_words_and_scores(spark, grammar):
    assert any("blockhead".startswith(stem) for stem in grammar.stems)
    toxic, calm, null, empty, long = score(spark, grammar, [
        "What a blockhead you are, BLOCKHEAD!", "A calm day.", None, "", "calm words here " * 50_000])
    assert toxic.score >= toxicity.TOXIC_FROM > calm.score
    assert calm.score == null.score == empty.score == long.score
    text = "What a blockhead you are, BLOCKHEAD!"
    assert [text[m.start:m.end].lower() for m in toxic.matches] == ["blockhead"] * 2


def test_context_changes_the_weight(grammar):
    match = grammar.matcher()
    weigh = lambda text: sum(w for *_, w in match(text))
    plain = weigh("a blockhead")
    assert weigh("you blockhead") == pytest.approx(1.5 * plain)
    assert weigh("not a blockhead") == pytest.approx(0.5 * plain)
    assert weigh("critics said blockhead") == pytest.approx(0.5 * plain)
    assert weigh("she said. blockhead") == pytest.approx(plain)
    assert weigh("kill the lights") == 0 < weigh("they kill")


def test_threats_count_wherever_the_target_stands(grammar):
    match = grammar.matcher()
    found = lambda text: [(text[a:b], w) for a, b, w in match(text)]
    assert found("I will kill you") == found("you kill") == [("kill", 1.5)]
    assert found("killing you") == [("killing", 1.5)] and found("they destroyed it") == [("destroyed", 1.5)]
    assert found("I will not kill you") == [("kill", 0.75)]
    assert found("kill the lights. you may go") == []


def test_short_insults_are_learned_as_whole_words(spark):
    """The insult is made up for the test."""
    docs = [(i, f"{CALM[i % 4]} number {i}" + (". you zog" if i % 5 == 0 else "")) for i in range(200)]
    labels = [(i, int(i % 5 == 0)) for i in range(200)]
    learned = toxicity.learn(spark.createDataFrame(docs, "doc_id long, text string"),
                             spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert set(learned.stems) == {"zog"}
    match = learned.matcher()
    assert match("a zog") and not match("a zogging")


def test_without_labels(spark):
    empty = toxicity.learn(spark.createDataFrame([(1, "x")], "doc_id long, text string"),
                           spark.createDataFrame([], "doc_id long, toxic int"))
    assert score(spark, empty, ["you blockhead"])[0].score == 0
