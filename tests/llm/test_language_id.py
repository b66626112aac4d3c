import random

from leasegrid.llm import language_id

SCHEMA = "doc_id long, text string, lang string, lang_pred string, score int"

# Common words of four languages, strung together for the test.
WORDS = {
    "en": "the of and to in is that was for with this have from they which would there their what about",
    "de": "der die und das nicht mit sich auf ist eine auch werden nach wird bei einer durch wurde noch über",
    "fr": "le de la les des est dans que une pour qui pas sur plus par avec être cette mais où très",
    "es": "el de que los se del las por con una para como más pero sus este entre cuando también según",
}


def made_up(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        lang = rng.choice(list(WORDS))
        text = " ".join(rng.choice(WORDS[lang].split()) for _ in range(rng.randint(8, 80)))
        rows.append((i, text.upper() if i % 7 == 0 else text, lang, None, 1))
    return rows


def test_unseen_texts_get_their_language(spark):
    classifier = language_id.train(spark.createDataFrame([*made_up(300, 1), (900, None, "xx", None, 1), (901, "x", None, None, 1)], SCHEMA))
    assert classifier.families == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    unseen = made_up(300, 2)
    out = language_id.languages(spark.createDataFrame(unseen, SCHEMA), classifier).collect()
    right = sum(r.lang_pred == unseen[r.doc_id][2] for r in out)
    assert right >= 0.97 * len(unseen)
    assert all(0 <= r.score <= 1 for r in out)


def test_texts_without_letters_are_undetermined(spark):
    classifier = language_id.train(spark.createDataFrame(made_up(60, 1), SCHEMA))
    odd = [None, "", "12 . 3", "漢字", "a", "the " * 100_000]
    out = language_id.languages(spark.createDataFrame([(i, t, None, None, 1) for i, t in enumerate(odd)], SCHEMA), classifier)
    got = {r.doc_id: r.lang_pred for r in out.collect()}
    assert [got[i] == "und" for i in range(6)] == [True, True, True, False, False, False]
    assert got[5] == "en"


def test_without_training_rows_all_is_undetermined(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert language_id.train(empty) is None
    assert language_id.languages(empty, None).count() == 0
    assert language_id.languages(spark.createDataFrame(made_up(2, 1), SCHEMA), None).first().lang_pred == "und"
