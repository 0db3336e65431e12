"""From raw documents to token ids, in stages that each write a table.

Each stage takes the session, the documents that the stage before it kept and
the dataset folder.  All but the last return the columns of `documents`.

    python -c "import corpus_pipeline as p; p.run(spark, '/data/corpus')"
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.byte_bpe import encode_documents
from lanewise.llm.decontaminate import find_benchmark_passages
from lanewise.llm.language_id import fit_dictionaries, identify_languages
from lanewise.llm.near_dedup import near_duplicates
from lanewise.llm.queries import read_table
from lanewise.llm.suffix_dedup import remove_repeats
from lanewise.plans_support import materialize


def with_safe_names(docs: DataFrame, used: tuple[str, ...]) -> tuple[DataFrame, list[Column]]:
    """`docs` with names that no operator uses for all columns but the `used` ones.

    The list brings them back under their own names.
    """
    names = {name: name if name in used else f"own_{i}" for i, name in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(safe).alias(name) for name, safe in names.items()]


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and long ones that fit no language clearly.

    If no document names its language, there is nothing to compare with, and all
    documents with letters stay.
    """
    dictionaries = fit_dictionaries(docs)
    if not dictionaries:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    safe, own = with_safe_names(docs, ("doc_id", "text"))
    return identify_languages(safe, dictionaries).where("accepted").select(own)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept.hint("merge"), "doc_id", "left_semi").select(docs.columns)


def without_cut_characters(text: Column) -> Column:
    """Drop what is left of characters that a cut went through.

    These become U+FFFD, so those that the text had before are written in another
    way meanwhile: as an escape character and a letter.
    """
    escapes = (("\x1a", "\x1aa"), ("\ufffd", "\x1ab"))
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    text = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    for plain, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings that earlier documents have; drop documents of which nothing is left."""
    safe, own = with_safe_names(docs, ("doc_id", "text"))
    left = remove_repeats(safe, carry=tuple(name for name in safe.columns if name not in ("doc_id", "text")))
    whole = F.col("kept").cast("string")
    text = F.when(F.col("n_removed") > 0, without_cut_characters(whole)).otherwise(F.make_valid_utf8(whole))
    kept = left.withColumn("text", text).where("n_removed = 0 or trim(text) != ''")
    kept = kept.select(own)
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else kept


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    hit = find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).where("n_hit > 0")
    return docs.join(hit.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return encode_documents(docs).select("doc_id", "n_tokens", "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("suffix_dedup", cut_repeated_text),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` of a dataset folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
