from lanewise.llm import token_lengths
from tests.llm.samples import documents, frame


def test_histogram_answers_every_limit(spark):
    lengths = [0, 3, 3, 5, 1030, 1030, 5000, 70_000]
    rows = token_lengths.length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long")).orderBy("n_tokens").collect()
    assert [r.n_tokens for r in rows] == sorted(set(lengths))
    for r in rows:
        within = [n for n in lengths if n <= r.n_tokens]
        assert (r.n_docs, r.docs_within, r.docs_longer) == (lengths.count(r.n_tokens), len(within), len(lengths) - len(within))
        assert r.tokens_within == sum(within) and r.quantile == len(within) / len(lengths)
        assert r.truncated_total == sum(min(n, r.n_tokens) for n in lengths)
    for limit in (1, 4, 1000, 1031, 69_999):
        below = [r for r in rows if r.n_tokens <= limit][-1]
        assert below.truncated_total + (limit - below.n_tokens) * below.docs_longer == sum(min(n, limit) for n in lengths)


def test_counts_of_documents(spark):
    docs = frame(spark, documents())
    histogram = token_lengths.length_histogram(token_lengths.token_counts(docs))
    assert histogram.agg({"n_docs": "sum"}).first()[0] == docs.count()
    assert histogram.where("n_tokens = 0").first().n_docs == 2  # the null and the empty text
    assert token_lengths.length_histogram(token_lengths.token_counts(frame(spark, []))).count() == 0
