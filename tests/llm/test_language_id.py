import random

from lanewise.llm.language_id import UNDETERMINED, LanguageSizes, fit_dictionaries, identify_languages, letters_of
from tests.llm.samples import DOCUMENT_SCHEMA, frame, sentence


def labelled(seed, n=80):
    rng = random.Random(seed)
    return [(i, sentence(rng, 40, lang), lang, "made") for i, lang in enumerate(["en", "fr"] * (n // 2))]


def test_held_out_accuracy(spark):
    dictionaries = fit_dictionaries(frame(spark, labelled(1)))
    found = identify_languages(frame(spark, labelled(2)), dictionaries).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found)
    assert all(0 <= r.score <= 1 for r in found)


def test_odd_texts(spark):
    odd = [(1, None, "en", ""), (2, "", None, ""), (3, "12 !! ²", None, ""), (4, "the", "fr", ""), (5, "xq " * 50_000, None, ""), (5, "xq " * 50_000, None, "")]
    docs = spark.createDataFrame([(*row, 1.5) for row in odd], DOCUMENT_SCHEMA + ", score double")
    found = identify_languages(docs, fit_dictionaries(frame(spark, labelled(1)))).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found[:3]] == [UNDETERMINED] * 3 and not any(r.accepted for r in found[:3])
    assert found[3].lang_pred == "en" and found[3].accepted
    assert not found[4].accepted and found[4] == found[5]


def test_short_texts(spark):
    rng = random.Random(4)
    clean = [(i, sentence(rng, 15, lang), lang, "clean") for i, lang in enumerate(["en", "fr"] * 100)]
    # Made-up words of letters that neither language uses in this way.
    junk = [(i, " ".join("".join(rng.choices("bjkmpqvxyz", k=6)) for _ in range(15)), None, "junk") for i in range(200)]
    found = identify_languages(frame(spark, clean + junk), fit_dictionaries(frame(spark, labelled(1))))
    accepted = {r.source: r["count"] for r in found.where("accepted").groupBy("source").count().collect()}
    assert accepted["clean"] >= 196 and accepted.get("junk", 0) <= 10


def test_scores_are_the_margins_between_compressed_sizes(spark):
    dictionaries = fit_dictionaries(frame(spark, labelled(1)))
    rows = [(i, sentence(random.Random(i), n, lang), lang, "") for i, (n, lang) in enumerate([(3, "en"), (30, "fr"), (400, "en"), (2000, "fr")])]
    for row in identify_languages(frame(spark, rows), dictionaries).collect():
        data = letters_of(row.text).encode()
        sizes = {}
        for lang, content in dictionaries.items():
            known = LanguageSizes({lang: content}).compressors[lang]
            sizes[lang] = sum(len(known.compress(data[i : i + 500])) for i in range(0, len(data), 500))
        assert row.lang_pred == min(sizes, key=sizes.get)
        assert row.score == 1 - min(sizes.values()) / max(sizes.values())


def test_mixed_languages_are_accepted(spark):
    rng = random.Random(9)
    mixed = sentence(rng, 300) + " " + sentence(rng, 300, "fr")
    found = identify_languages(frame(spark, [(1, mixed, None, "")]), fit_dictionaries(frame(spark, labelled(1)))).first()
    assert found.accepted and found.lang_pred in ("en", "fr")


def test_nothing_to_learn_from(spark):
    assert fit_dictionaries(frame(spark, [(1, None, "en", ""), (2, "text", None, "")])) == {}
    assert identify_languages(frame(spark, labelled(1, 2)), {}).where("accepted").count() == 0
    assert identify_languages(frame(spark, []), {}).count() == 0


def test_the_sample_is_bounded(spark):
    dictionaries = fit_dictionaries(frame(spark, labelled(1)), rows_per_language=3, chars_per_row=50)
    assert all(0 < len(content) <= 3 * 60 for content in dictionaries.values())
