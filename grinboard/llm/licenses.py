"""License detection for files in a directory tree, using only built-in DataFrame functions.

A license header can appear anywhere, so every line and paragraph is treated as a *passage*, as is
the full text of a license file. Passages and templates are sparse TF-IDF vectors of unigrams and
bigrams, and each passage is matched to the template with the highest cosine similarity. A file with
no match inherits from the license file in its own directory or the nearest ancestor directory.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    get,
    inline,
    lit,
    ln,
    lower,
    max_by,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from grinboard.llm.frames import let, materialize_step
from grinboard.llm.license_templates import TEMPLATES
from grinboard.operators.skew import join_salted
from grinboard.workspace import materialize

UNKNOWN_LICENSE = "NOASSERTION"
MAX_TEMPLATE_CHARACTERS = 1 << 20

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(licen[cs]e|copying|unlicense)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst))?$"
)
# Versions such as 2.0 and compounds such as BY-NC are single tokens.
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:[.-][\p{L}\p{N}]++)*+"
# Paragraphs are delimited by lines with no words, such as blank lines or bare comment markers.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
# Template words that occur in almost any English text.
_STOP_WORDS = "a and are as at be by for from in is it of that the this to with".split()


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.7,
) -> DataFrame:
    """Detect the license of each row in ``files`` (``doc_id``, ``path``, ``text``).

    Returns one row per input row, including duplicates, with ``doc_id``, ``path``, the ``license``,
    the cosine ``similarity`` of the matching passage, the ``origin`` (``header``, ``license_file``
    or ``inherited``) and the ``license_path`` of the declaring file. The last four are null if no
    license is found.

    If several passages reach ``threshold``, or a directory has several license files, the one with
    the highest matched template weight is used, with ties broken by license name. An unmatched
    license file, even an empty one, gets ``NOASSERTION``, which is inherited like any other
    license. Null text never matches and a null path never inherits. Other columns are ignored, and
    empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if not 0 < sum(len(text) for _, text in templates) <= MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    weights = _template_weights(files.sparkSession, templates)
    prefilter = _PassagePrefilter(weights.collect(), threshold)
    candidate_text = when(prefilter.has_key_word(_tokenize(col("text"))), col("text"))
    keyed_files = materialize_step(
        files.select("doc_id", "path", candidate_text.alias("text"))
    ).withColumns(
        {
            "file": unhex(md5(to_json(struct("doc_id", "path", "text")))),
            "directory": _directory_segments(col("path")),
            "is_license_file": coalesce(
                col("path").rlike(_LICENSE_FILE_PATTERN), lit(False)
            ),
        }
    )
    passages = _extract_candidate_passages(
        keyed_files.filter("text IS NOT NULL"), prefilter
    )
    matches = _best_matches(passages, weights, len(templates), threshold)
    fallback_license = when(col("is_license_file"), UNKNOWN_LICENSE)
    file_licenses = materialize_step(
        keyed_files.drop("text")
        .join(matches, "file", "left")
        .withColumn("license", coalesce("license", fallback_license))
    )
    return _with_inherited_licenses(file_licenses)


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _term_frequencies(text: Column) -> Column:
    """Return each distinct unigram and bigram as ``term``, with sublinear ``tf``: 1 + ln(count)."""

    def extract_sorted_terms(words: Column) -> Column:
        bigrams = transform(
            words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
        )
        return sort_array(concat(words, array_compact(bigrams)))

    def count_terms(sorted_terms: Column) -> Column:
        def build_entry(end: Column, start: Column) -> Column:
            return struct(
                get(sorted_terms, start).alias("term"),
                (1 + ln(end - start)).alias("tf"),
            )

        run_ends = transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i + 1),
        )
        return let(
            array_compact(run_ends),
            lambda ends: transform(
                ends,
                lambda end, i: build_entry(end, coalesce(get(ends, i - 1), lit(0))),
            ),
        )

    return let(let(_tokenize(text), extract_sorted_terms), count_terms)


def _idf(num_templates: int, doc_freq: Column) -> Column:
    return 1 + ln((1 + num_templates) / (1 + doc_freq))


def _template_weights(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the ``idf`` and L2-normalized TF-IDF ``weight`` per ``template`` and ``term``."""
    names, texts = (lit(list(values)) for values in zip(*templates))
    terms = (
        spark.range(len(templates), numPartitions=1)
        .select(col("id").cast("int").alias("template"))
        .withColumns(
            {"license": get(names, "template"), "text": get(texts, "template")}
        )
        .select("template", "license", inline(_term_frequencies(col("text"))))
    )
    weight = col("tf") * col("idf")
    return materialize(
        terms.withColumn(
            "idf", _idf(len(templates), count("*").over(Window.partitionBy("term")))
        )
        .withColumn("norm", sqrt(F.sum(weight**2).over(Window.partitionBy("template"))))
        .select(
            "template",
            "license",
            "norm",
            "term",
            "idf",
            (weight / col("norm")).alias("weight"),
        )
    )


class _PassagePrefilter:
    """Two cheap filters that never reject a passage meeting the cosine similarity threshold."""

    def __init__(self, weights: list[Row], threshold: float):
        self._least_share = threshold**2 * (1 - 1e-5)
        self._known_words = sorted({row.term for row in weights if " " not in row.term})
        self._key_words = set()
        for _, rows in groupby(sorted(weights), lambda row: row.template):
            remaining = {tuple(row.term.split(" ")): row.weight for row in rows}
            while sum(weight**2 for weight in remaining.values()) >= self._least_share:
                words = (term[0] for term in remaining if len(term) == 1)
                keyword = max(
                    words, key=lambda word: (word not in _STOP_WORDS, len(word), word)
                )
                remaining = {
                    term: weight
                    for term, weight in remaining.items()
                    if keyword not in term
                }
                self._key_words.add(keyword)

    def has_key_word(self, words: Column) -> Column:
        """Return whether ``words`` contains a template keyword.

        Cosine similarity is bounded by the norm of the template vector restricted to shared terms.
        Without any of the template's keywords (its rarest words), that norm is below the threshold.
        """
        return exists(words, lambda word: word.isin(sorted(self._key_words)))

    def is_mostly_known(self, words: Column) -> Column:
        """Return whether enough of ``words`` are in the template vocabulary to allow a match.

        Cosine similarity is also bounded by the norm of the passage's in-vocabulary terms. Each
        occurrence of a known word adds less than 3 to the sum of squared term frequencies,
        including its bigram. Each distinct unknown word adds at least 2, and has the highest IDF.
        """

        def can_reach_threshold(unknown_words: Column) -> Column:
            known_upper_bound = 3.0 * (size(words) - size(unknown_words))
            unknown_lower_bound = 2.0 * size(array_distinct(unknown_words)) - 1
            return known_upper_bound >= self._least_share * (
                known_upper_bound + unknown_lower_bound
            )

        return let(
            F.filter(words, lambda word: ~word.isin(self._known_words)),
            can_reach_threshold,
        )


def _extract_candidate_passages(
    files: DataFrame, prefilter: _PassagePrefilter
) -> DataFrame:
    """Return ``file``, ``passage`` and ``text`` for each passage that passes the prefilter."""
    text = col("text")
    full_text = array_compact(array(when(col("is_license_file"), text)))
    passages = concat(
        split(text, "\n"), split(text, _PARAGRAPH_BREAK_PATTERN), full_text
    )
    may_match = let(
        _tokenize(text),
        lambda words: prefilter.has_key_word(words) & prefilter.is_mostly_known(words),
    )
    return (
        files.select(
            "file", posexplode(array_distinct(passages)).alias("passage", "text")
        )
        .filter(may_match)
        .distinct()
    )


def _best_matches(
    passages: DataFrame, weights: DataFrame, num_templates: int, threshold: float
) -> DataFrame:
    """Return the best ``license`` per matched ``file``, with ``similarity`` and ``evidence``."""

    def with_sum_of_squares(terms: Column) -> Column:
        sum_of_squares = aggregate(terms, lit(0.0), lambda acc, term: acc + term.tf**2)
        return let(
            sum_of_squares,
            lambda total: transform(terms, lambda t: t.withField("squares", total)),
        )

    term_freqs = let(_term_frequencies(col("text")), with_sum_of_squares)
    terms = passages.select("file", "passage", inline(term_freqs))
    # The join drops out-of-vocabulary (OOV) terms, which have the highest IDF. Compute the passage
    # norm as if every term were OOV, subtracting the excess this adds for in-vocabulary terms.
    oov_idf = _idf(num_templates, lit(0))
    doc_freq = count("*").over(Window.partitionBy("term"))
    postings = weights.withColumn("excess", (oov_idf**2 - col("idf") ** 2) / doc_freq)
    dot_products = (
        terms.join(broadcast(postings), "term")
        .groupBy("file", "passage", "squares", "template", "license", "norm")
        .agg(
            F.round(F.sum(col("tf") * col("idf") * col("weight")), 9).alias("product"),
            F.sum(col("tf") ** 2 * col("excess")).alias("excess"),
        )
    )
    best_templates = dot_products.groupBy("file", "passage", "squares").agg(
        F.min(struct(-col("product"), "license", "product", "norm")).alias("best"),
        sqrt(col("squares") * oov_idf**2 - F.sum("excess")).alias("length"),
    )
    evidence = (col("similarity") * col("best.norm")).alias("evidence")
    return (
        best_templates.withColumn(
            "similarity", F.round(col("best.product") / col("length"), 6)
        )
        .filter(col("similarity") >= threshold)
        .groupBy("file")
        .agg(
            F.min(struct(-evidence, "best.license", "similarity", evidence)).alias(
                "match"
            )
        )
        .select("file", "match.license", "match.similarity", "match.evidence")
    )


def _directory_segments(path: Column) -> Column:
    """Split a path into its directory names, starting at the root."""
    segments = split(regexp_replace(path, "[^/]*$", ""), "/")
    return F.filter(segments, lambda segment: ~segment.isin("", "."))


def _with_inherited_licenses(file_licenses: DataFrame) -> DataFrame:
    declared_grant = struct("license", "similarity", col("path").alias("license_path"))
    rank = -coalesce("evidence", lit(0.0))
    directory_grants = (
        file_licenses.filter("is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.min(struct(rank, declared_grant.alias("grant")))["grant"].alias("grant"))
    )
    directories = materialize(file_licenses.groupBy("directory").count())
    ancestors = directories.select(
        "directory", explode(sequence(lit(0), array_size("directory"))).alias("depth")
    ).withColumn("ancestor", F.slice("directory", 1, col("depth")))
    inherited_grants = (
        join_salted(ancestors, directory_grants, ["ancestor"], ["directory"])
        .groupBy("directory")
        .agg(max_by("grant", "depth").alias("grant"))
    )
    has_license = col("license").isNotNull()
    origin = (
        when(col("is_license_file"), "license_file")
        .when(has_license, "header")
        .when(col("grant").isNotNull(), "inherited")
    )
    return (
        join_salted(
            file_licenses,
            inherited_grants,
            ["directory"],
            ["file"],
            "left",
            directories,
        )
        .withColumns(
            {
                "origin": origin,
                "grant": when(has_license, declared_grant).otherwise(col("grant")),
            }
        )
        .select(
            "doc_id",
            "path",
            "grant.license",
            "grant.similarity",
            "origin",
            "grant.license_path",
        )
    )
