"""Held-out accuracy, labels of mixed texts, and the path search against a plain Viterbi."""

import numpy as np

from scdflow.llm.languages import best_labels, predicted_languages, train_languages, with_language
from scdflow.sources import load_table


def _viterbi(scores, penalty):
    n, k = scores.shape
    total, back = np.zeros(k), []
    for row in scores:
        ways = total[:, None] - penalty * (1 - np.eye(k))
        back.append(ways.argmax(0))
        total = ways.max(0) + row
    return total.max()


def _value(scores, labels, penalty):
    return scores[np.arange(len(labels)), labels].sum() - penalty * (np.diff(labels) != 0).sum()


def test_labels_have_the_best_score():
    chance = np.random.default_rng(5)
    lengths = np.array([1, 0, 7, 33, 200, 64])
    for k in (1, 2, 5):
        scores = -chance.exponential(3, (lengths.sum(), k)).astype(np.float32)
        labels = best_labels(scores, lengths, 4.0, block=8)
        end = 0
        for n in lengths:
            own = slice(end, end + n)
            if n:
                assert abs(_value(scores[own], labels[own], 4.0) - _viterbi(scores[own], 4.0)) < 1e-2
            end += n


def test_held_out_accuracy(spark, tables_root):
    docs = load_table(spark, f"{tables_root}/sf0.01", "documents")
    rows = predicted_languages(docs).join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_mixed_and_odd_texts(spark):
    # The training texts and the odd ones are made up for this test.
    english = "the weather is nice and the people are walking with their dogs through the old town this morning "
    german = "das wetter ist schön und die leute gehen heute morgen mit ihren hunden durch die alte stadt spazieren "
    russian = "сегодня хорошая погода и люди гуляют со своими собаками по старому городу этим утром "
    learned = spark.createDataFrame([(english, "en"), (german, "de"), (russian, "ru"), (None, "en"), ("x", None)], "text string, lang string")
    model = train_languages(learned)
    assert model.languages == ["de", "en", "ru"]
    texts = [english + german, None, "", " 12 !?", russian, "the " * 30_000, "привет мир", "ქართული ენა", "the", "the", "½ ² ① ⅷ 3"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, score int")
    got = {r.doc_id: r for r in with_language(docs, model).collect()}
    assert [(s.start, s.end, s.lang) for s in got[0].language_spans] == [(0, len(english), "en"), (len(english), len(english + german), "de")]
    assert [got[i].lang_pred for i in (1, 2, 3, 10)] == ["und"] * 4 and got[1].score == 0
    assert got[4].lang_pred == got[6].lang_pred == "ru" and got[4].score == 1
    assert got[5].lang_pred == got[8].lang_pred == got[9].lang_pred == "en" and got[7].lang_pred in model.languages
    assert with_language(docs.limit(0), model).count() == 0
    untrained = train_languages(learned.limit(0))
    assert {r.lang_pred for r in with_language(docs, untrained).collect()} == {"und", None}
