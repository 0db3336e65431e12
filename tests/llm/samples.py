"""Documents made up for the tests: invented words, near copies and odd rows."""

import random

WORDS = {
    "en": ["the", "of", "and", "thing", "with", "ought", "water", "other", "which", "there"],
    "fr": ["le", "une", "eau", "dans", "être", "pour", "vieux", "quelle", "nous", "déjà"],
}
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def sentence(rng, n, lang="en"):
    return " ".join(rng.choice(WORDS[lang]) + str(rng.choice(["", "ing", "er", "s"])) for _ in range(n))


def documents(seed=1, n=60):
    """Texts with shared passages, exact copies, near copies, nulls and empty texts."""
    rng = random.Random(seed)
    passages = [sentence(rng, 20) for _ in range(5)]
    rows = []
    for doc_id in range(n):
        kind = rng.random()
        if kind < 0.15 and rows:
            text = rng.choice(rows)[1]
        elif kind < 0.35 and rows and rng.choice(rows)[1]:
            words = (rng.choice([r[1] for r in rows if r[1]])).split(" ")
            words[rng.randrange(len(words))] = "changed"
            text = " ".join(words)
        else:
            text = " ".join(rng.choice(passages) if rng.random() < 0.3 else sentence(rng, rng.randrange(1, 40)) for _ in range(3))
        rows.append((doc_id * 2, text, "en", "made"))
    return [*rows, (n * 2, None, None, None), (n * 2 + 2, "", "en", None), (n * 2 + 4, " \n\t", None, "made"), (n * 2 + 6, "Été, été", "fr", "x")]


def frame(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA)
