"""Language identification by compression.

For each language a zstandard raw-content dictionary holds sample text.  A text
compresses best with the dictionary of its own language.  Texts are compressed
in blocks, so that a long text keeps drawing on the dictionary instead of on
itself.  If the margins between the two smallest sizes are narrow in its blocks,
no language fits clearly, and the text is rejected.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from lanewise.llm.batches import portions

UNDETERMINED = "und"
BLOCK_BYTES = 500
SHORT_BYTES = 200
HASHES = 2**40
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters_of(text: str) -> str:
    """Lower-case words of a text, without digits and punctuation."""
    return NOT_LETTERS.sub(" ", text.lower())


def fit_dictionaries(labelled: DataFrame, rows_per_language: int = 400, chars_per_row: int = 2000, dictionary_bytes: int = 65_536) -> dict[str, bytes]:
    """Dictionary content per value of `lang`, from a bounded sample of rows.

    The sample is the `rows_per_language` rows of each language with the least
    hash of `doc_id`, each cut to `chars_per_row`, and the dictionary is the first
    `dictionary_bytes` of their letters: with long texts, fewer rows fill it.  Rows
    with a null text or language are not used.  The languages come in order of their number of
    rows, most frequent first.
    """
    rows = labelled.where("text is not null and lang is not null")
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()}
    if not counts:
        return {}
    # Least hashes lie below this bound, which a few times as many rows pass as are
    # wanted, so the rows to rank don't grow with the table.
    bounds = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, int(min(1, 4 * rows_per_language / n) * HASHES))])
    place = F.pmod(F.xxhash64("doc_id"), F.lit(HASHES))
    ranked = Window.partitionBy("lang").orderBy(place, "text")
    sample = (
        rows.where(place < bounds[F.col("lang")])
        .select("doc_id", "lang", F.substring("text", 1, chars_per_row).alias("text"))
        .withColumn("place", F.row_number().over(ranked))
        .where(F.col("place") <= rows_per_language)
    )
    texts: dict[str, list[str]] = {lang: [] for lang in counts}
    for row in sample.orderBy("lang", "place").collect():
        texts[row["lang"]].append(letters_of(row["text"]))
    return {lang: " ".join(parts).encode()[:dictionary_bytes] for lang, parts in texts.items()}


class LanguageSizes:
    """Compressed sizes of a text under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        parameters = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY, min_match=4, search_log=3, window_log=18, hash_log=17, chain_log=17, write_content_size=0, write_dict_id=0
        )
        self.compressors = {
            lang: zstandard.ZstdCompressor(
                compression_params=parameters,
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            )
            for lang, content in dictionaries.items()
        }

    def best(self, text: str | None) -> tuple[str, float, float, int]:
        """The language, its margin to the next one over the whole text, the mean
        margin within blocks (both 0 to 1) and the bytes compared."""
        letters = letters_of(text or "")
        if not self.compressors or not any(map(str.isalpha, letters)):
            return UNDETERMINED, 0.0, 0.0, 0
        data = letters.encode()
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = [[len(c.compress(block)) for block in blocks] for c in self.compressors.values()]
        totals = [sum(row) for row in sizes]
        lang = list(self.compressors)[totals.index(min(totals))]
        if len(sizes) == 1:
            return lang, 1.0, 1.0, len(data)
        least, second = sorted(totals)[:2]
        pairs = [sorted(block)[:2] for block in zip(*sizes, strict=True)]
        return lang, 1 - least / second, 1 - sum(a for a, _ in pairs) / sum(b for _, b in pairs), len(data)


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = 0.02, min_margin_short: float = 0.04, min_bytes: int = 80) -> DataFrame:
    """`lang_pred`, `score` and `accepted` for the whole `text` of each row.

    `score` is the margin by which the best dictionary beats the next one.  A
    text is rejected (`accepted` false) when it has no letters, with `lang_pred`
    `und`, or when the margins within its blocks are under `min_margin`.  Texts with
    fewer than 200 bytes of letters need `min_margin_short`, as chance weighs more
    in them, and those with fewer than `min_bytes`, about a sentence, are accepted: even
    clean ones may show no clear margin.  A text that mixes languages is clear in each part and so accepted.
    Ties go to the language with more rows in the fitted data.  All columns of `docs` stay,
    but for earlier ones of these three names.
    """
    added = {"lang_pred": pa.string(), "score": pa.float64(), "accepted": pa.bool_()}
    docs = docs.drop(*added)

    def fits(lang: str, margin: float, n_bytes: int) -> bool:
        return lang != UNDETERMINED and (n_bytes < min_bytes or margin >= (min_margin_short if n_bytes < SHORT_BYTES else min_margin))

    content = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = LanguageSizes(content.value)
        for batch in portions(batches):
            found = [sizes.best(text) for text in batch["text"].to_pylist()]
            columns = [
                [lang for lang, *_ in found],
                [margin for _, margin, *_ in found],
                [fits(lang, clear, n) for lang, _, clear, n in found],
            ]
            arrays = [pa.array(values, kind) for values, kind in zip(columns, added.values(), strict=True)]
            yield pa.record_batch([*batch.columns, *arrays], names=[*batch.schema.names, *added])

    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())])
    return docs.mapInArrow(run, schema)
