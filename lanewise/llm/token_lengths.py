"""Exact histogram of encoded document lengths.

Documents are counted by length in tokens.  Running and suffix sums over the
distinct lengths then answer, for every context limit, how many documents fit,
the quantile a length stands at and how many tokens remain when longer documents
are cut at the limit.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.llm.batches import portions
from lanewise.llm.byte_bpe import load_ranks, rank_file
from lanewise.plans_support import materialize

LENGTHS_PER_BLOCK = 1024


def token_counts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """`n_tokens` of each row's `text` under the byte-level BPE vocabulary; 0 for null."""
    ranks = docs.sparkSession.sparkContext.broadcast(rank_file(tokenizer_dir))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(ranks.value)
        for batch in portions(batches):
            lengths = [len(ids) // 4 for ids in bpe.encode(text or "" for text in batch["text"].to_pylist())]
            yield pa.record_batch({"n_tokens": pa.array(lengths, pa.int64())})

    return docs.select("text").mapInArrow(run, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Totals for each distinct value of `n_tokens`, read as a context limit.

    - `n_docs`, `docs_within`, `docs_longer`: documents of, up to and over this length
    - `quantile`: share of documents up to this length
    - `tokens_within`: tokens in documents up to this length
    - `truncated_total`: tokens left when every document is cut at this length

    Between two listed lengths a and b, the total for a limit m is the one of a
    plus (m - a) * `docs_longer` of a, so the table answers every limit.  Null
    lengths are not counted; an empty table gives an empty result.
    """
    counts = materialize(lengths.where("n_tokens is not null").groupBy("n_tokens").agg(F.count("*").alias("n_docs")))
    counts = counts.withColumn("block", F.floor(F.col("n_tokens") / LENGTHS_PER_BLOCK))
    # Sums run within blocks of lengths, then over the few block totals.
    blocks = counts.groupBy("block").agg(F.sum("n_docs").alias("docs"), F.sum(F.expr("n_docs * n_tokens")).alias("tokens"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("docs").over(before), F.lit(0)).alias("docs_before"),
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("tokens_before"),
        F.sum("docs").over(Window.partitionBy()).alias("all_docs"),
    )
    within = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(Window.unboundedPreceding, 0)
    return (
        counts.join(blocks, "block")
        .withColumn("docs_within", F.col("docs_before") + F.sum("n_docs").over(within))
        .withColumn("tokens_within", F.col("tokens_before") + F.sum(F.expr("n_docs * n_tokens")).over(within))
        .withColumn("docs_longer", F.expr("all_docs - docs_within"))
        .select(
            "n_tokens",
            "n_docs",
            "docs_within",
            "docs_longer",
            F.expr("docs_within / all_docs").alias("quantile"),
            "tokens_within",
            F.expr("tokens_within + n_tokens * docs_longer").alias("truncated_total"),
        )
    )
