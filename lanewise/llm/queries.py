"""The corpus operators applied to the tables of a dataset folder.

Every function takes the session and a folder holding one Parquet table per
name, and returns one result row per document unless it says otherwise.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import byte_bpe, chat_format, decontaminate, language_id, license_scan, merkle_manifest, near_dedup, sharding, suffix_dedup, token_files, token_lengths, topk_search
from lanewise.plans_support import output_dir, write_table
from lanewise.sources.tables import table_path

HELD_OUT_FOLDS = 3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def is_held_out() -> F.Column:
    """Documents kept out of fitting, a third chosen by the checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % HELD_OUT_FOLDS == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learned from the ones not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    dictionaries = language_id.fit_dictionaries(docs.where(~is_held_out()))
    found = language_id.identify_languages(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "accepted")


def document_token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Exact histogram of document lengths in tokens: one row per distinct length."""
    return token_lengths.length_histogram(token_lengths.token_counts(read_table(spark, folder, "documents")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the bytes they decode to."""
    encoded = byte_bpe.encode_documents(read_table(spark, folder, "documents"))
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token ids to compressed files, and what is read back from them."""
    blocks = write_table(token_files.encode_blocks(read_table(spark, folder, "documents")), output_dir(spark, folder, "token_files"))
    return token_files.read_documents(blocks).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = decontaminate.find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes, with equal texts in one shard."""
    shards = sharding.assign_shards(read_table(spark, folder, "documents"), n_shards=8)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in the documents: one row for each."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe what is read back from the result."""
    turns = chat_format.canonical_turns(conversations.select("conv_id", "turn", "role", "text"), ["conv_id", "turn"])
    back = chat_format.read_formatted(chat_format.format_turns(turns, "conv_id", ["turn"]))
    said = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    trained = F.concat_ws("", "trained")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches for each embedding whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return topk_search.top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document once strings of earlier documents are cut."""
    left = suffix_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their runs of four words."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), words=4, percent=80)


def checked_documents(docs: DataFrame) -> DataFrame:
    """Check received copies of documents against the manifest of the originals.

    `docs` holds `received_text` beside the columns of `documents`.  A copy is
    verified if its digest leads to the root along the original's path.
    """
    about = ["doc_id", "source", "lang", "n_chars"]
    leaf, received = (merkle_manifest.row_digest(*about, text) for text in ("text", "received_text"))
    proven = merkle_manifest.prove(docs.select("doc_id", "source", leaf.alias("leaf"), received.alias("received")), "source", "doc_id", "leaf")
    path = F.col("path")
    found = proven.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle_manifest.proof(path), 256).alias("proof_sha256"), merkle_manifest.folded(F.col("received"), path).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
