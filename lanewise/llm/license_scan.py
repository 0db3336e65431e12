"""License notices in documents, by word-bigram similarity to templates.

Each template is compared with the runs of words of a text whose length allows a
match: the Dice coefficient 2 * common / (a + b) of their word bigrams can only
reach a threshold if their sizes a and b are close.  A run may begin and end
anywhere in the text, but the best ones do so at bigrams of the template.
"""

import re
from collections import Counter
from math import ceil, floor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.license_texts import LICENSE_TEXTS

# Customary notices by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
)

# Some notices are among the texts too; equal ones are compared once.
TEMPLATES = tuple(dict.fromkeys((*NOTICES, *LICENSE_TEXTS)))
NEVER = 2**31 - 1
WORD = "[^A-Za-z0-9]*[A-Za-z0-9]+[^A-Za-z0-9\\s]*"  # with what stands before it, and the marks right after it


def template_bigrams(text: str) -> list[str]:
    """Pairs of neighbouring words of a template, normalized as texts are."""
    words = re.sub("[^A-Za-z0-9]+", " ", text).lower().split()
    return [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


def _known_bigrams(text: str, known: set[str]) -> Column:
    """The bigrams of a text that are `known`, with their places from 0."""
    firsts, seconds = (sorted(set(words)) for words in zip(*(pair.split() for pair in known), strict=True))

    def pairs(words: Column) -> Column:
        n = F.size(words) - 1
        # Most words are in no template, and so most pairs need not be put together.
        return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.when(a.isin(firsts) & b.isin(seconds), F.concat_ws(" ", a, b)))

    words = F.split(F.trim(F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", " "))), " ")
    hits = F.transform(F.transform(F.array(words), pairs)[0], lambda pair, i: F.when(pair.isin(sorted(known)), F.struct(pair.alias("pair"), i.alias("at"))))
    return F.array_compact(hits)


def _template(place: int, license_id: str, pairs: list[str], threshold: float) -> Column:
    """A template with the bigrams of a text (`hits`) that it has."""
    counts = Counter(pairs)
    repeated = {pair: n for pair, n in counts.items() if n > 1} or {pairs[0]: 1}
    # For a template of b bigrams, sizes from b * t / (2 - t) to b * (2 - t) / t can match.
    return F.struct(
        F.lit(place).alias("place"),
        F.lit(license_id).alias("license_id"),
        F.lit(len(pairs)).alias("size"),
        F.lit(max(1, ceil(len(pairs) * threshold / (2 - threshold) - 1e-9))).alias("low"),
        F.lit(floor(len(pairs) * (2 - threshold) / threshold + 1e-9)).alias("high"),
        F.create_map(*[F.lit(x) for item in repeated.items() for x in item]).alias("repeated"),
        F.filter("hits", lambda hit: hit["pair"].isin(list(counts))).alias("hits"),
    )


def _is_dense(found: Column) -> Column:
    """Whether some run of at most `high` bigrams has `low` of the template's."""
    hits, low = found["hits"], found["low"]
    n = F.greatest(F.size(hits) - low + 1, F.lit(0))
    spans = F.zip_with(F.slice(hits, F.lit(1), n), F.slice(hits, low, n), lambda first, last: last["at"] - first["at"])
    return F.exists(spans, lambda span: span < found["high"])


def _with_repeats(found: Column) -> Column:
    """Give each hit the places `before` and `after` it that decide whether it is common.

    A bigram that the template has m times is common in a run up to m times, so a
    hit counts if the m-th equal one before it lies outside the run.
    """

    def mark(hit: Column, i: Column) -> Column:
        copies = F.coalesce(found["repeated"][hit["pair"]], F.lit(1))

        def place(other: Column, default: int) -> Column:
            return F.coalesce(F.when(other["pair"] == hit["pair"], other["at"]), F.lit(default))

        return F.struct(hit["at"].alias("at"), place(F.get(found["hits"], i - copies), -1).alias("before"), place(F.get(found["hits"], i + copies), NEVER).alias("after"))

    return found.withField("hits", F.array_sort(F.transform(found["hits"], mark)))


def _runs(found: Column, threshold: float) -> Column:
    """For each place where a run can begin, the run that exceeds the threshold by most."""
    hits, low, high, size = (found[name] for name in ("hits", "low", "high", "size"))

    def run(first: Column, i: Column) -> Column:
        start = first["at"]
        previous, last = F.get(hits, i - 1), F.get(hits, i + low - 1)
        # A run gains by a common bigram right before it, so it begins there instead.
        extends = F.coalesce((previous["at"] == start - 1) & (previous["after"] >= previous["at"] + high), F.lit(False))

        def step(best: Column, hit: Column) -> Column:
            common = best["common"] + (hit["before"] < start).cast("int")
            length = hit["at"] - start + 1
            surplus = F.round(2 * common - threshold * (length + size), 6)
            reached = F.when(length <= high, F.struct(surplus.alias("surplus"), length.alias("length"), common.alias("common")))
            return F.struct(common.alias("common"), F.greatest(best["run"], reached).alias("run"))

        none = F.struct(F.lit(-1.0).alias("surplus"), F.lit(0).alias("length"), F.lit(0).alias("common"))
        best = F.aggregate(F.slice(hits, i + 1, high), F.struct(F.lit(0).alias("common"), none.alias("run")), step, lambda best: best["run"])
        return F.when(
            (last["at"] - start < high) & ~extends,
            F.transform(
                F.array(best),
                lambda b: F.struct(
                    (-b["surplus"]).alias("order"),
                    found["place"].alias("place"),
                    start.alias("start"),
                    (start + b["length"] - 1).alias("end"),
                    found["license_id"].alias("license_id"),
                    (2 * b["common"] / (b["length"] + size)).alias("dice"),
                ),
            )[0],
        )

    return F.filter(F.transform(hits, run), lambda r: r["order"] <= 0)


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """License notices found anywhere in the `text` of each row.

    Returns `doc_id`, `line` (from 1; 0 for a notice that goes on over a line
    break), `license_id`, `dice` and the matching `notice`: one row for each run of
    words whose Dice coefficient with a template reaches `threshold`.  Of runs that
    overlap, the one that exceeds the threshold by most bigrams is given, so a long
    text goes before a notice within it; ties go to the template listed first.
    Case, punctuation, spacing and line breaks don't count.  A pair of words is
    common as often as both the run and the template have it.  Texts that are null,
    empty or without a notice give no rows; repeated rows repeat their results.
    Templates need two words at least.
    """
    bigrams = [template_bigrams(text) for _, text in templates]
    rows = docs.select("doc_id", "text", _known_bigrams("text", set().union(*bigrams)).alias("hits"))
    found = F.array(*[_template(place, license_id, pairs, threshold) for place, ((license_id, _), pairs) in enumerate(zip(templates, bigrams, strict=True))])
    found = F.transform(F.filter(found, _is_dense), lambda f: f.withField("hits", F.array_sort(f["hits"])))
    # Texts that only repeat a few of a template's bigrams are done with here.
    found = F.filter(F.transform(found, _with_repeats), lambda f: F.size(F.filter(f["hits"], lambda hit: hit["before"] < 0)) >= f["low"])
    runs = F.array_sort(F.flatten(F.transform(found, lambda f: _runs(f, threshold))))

    def keep(kept: Column, run: Column) -> Column:
        overlaps = F.exists(kept, lambda k: (k["start"] <= run["end"]) & (run["start"] <= k["end"]))
        return F.when(overlaps, kept).otherwise(F.concat(kept, F.array(run)))

    chosen = F.transform(F.array(runs), lambda r: F.aggregate(r, F.slice(r, 1, 0), keep))[0]
    rows = rows.select("doc_id", "text", F.explode(chosen).alias("run"))

    rows = rows.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    start, end = F.col("run.start"), F.col("run.end")
    first_line = F.array_join(F.slice("words", F.lit(1), start + 1), "")
    notice = F.regexp_replace(F.array_join(F.slice("words", start + 1, end - start + 2), ""), r"^[^A-Za-z0-9]*\s", "")
    rows = rows.select("doc_id", "run", notice.alias("notice"), (F.length(first_line) - F.length(F.replace(first_line, F.lit("\n"), F.lit(""))) + 1).alias("line"))
    line = F.when(F.contains("notice", F.lit("\n")), 0).otherwise(F.col("line"))
    return rows.select("doc_id", line.alias("line"), "run.license_id", "run.dice", "notice")
