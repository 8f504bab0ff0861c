import math
import re
import textwrap
from collections import Counter

import pytest

from grinboard.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from grinboard.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_sorted_by_id,
    uses_python_udf,
    with_conflicting_columns,
)

LONGEST_TEMPLATES = {
    name: text
    for name, text in sorted(TEMPLATES, key=lambda template: len(template[1]))
}


def create_files_df(spark, rows):
    rows_with_ids = [(doc_id, *row[:2]) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "doc_id long, path string, text string")


def nearest_template(query_text):
    def count_terms(text):
        words = re.findall(r"[a-z0-9]+(?:[.-][a-z0-9]+)*", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    doc_frequency = Counter(term for _, text in TEMPLATES for term in count_terms(text))

    def compute_normalized_tfidf(text):
        vector = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + len(TEMPLATES)) / (1 + doc_frequency[term])))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*vector.values())
            for term, weight in vector.items()
        }

    query_vector = compute_normalized_tfidf(query_text)
    negated_cosine, name = min(
        (
            -round(
                sum(
                    weight * query_vector.get(term, 0)
                    for term, weight in compute_normalized_tfidf(text).items()
                ),
                6,
            ),
            name,
        )
        for name, text in TEMPLATES
    )
    return (
        (name, pytest.approx(-negated_cosine, abs=2e-6))
        if -negated_cosine >= 0.7
        else (None, None)
    )


def test_corrupted_templates_match_reference_cosine_similarity(spark):
    # The license texts are corrupted on purpose.
    generator = TextGenerator(10)
    texts = [
        generator.edited(text, edits)
        for _, text in TEMPLATES[::2]
        for edits in (0, 1, 2)
    ]
    result_df = scan_licenses(create_files_df(spark, [(None, text) for text in texts]))
    assert not uses_python_udf(result_df)
    actual = [(row.license, row.similarity) for row in collect_sorted_by_id(result_df)]
    assert actual == [nearest_template(text) for text in texts]
    assert [name for name, _ in actual[::3]] == [name for name, _ in TEMPLATES[::2]]


def test_files_inherit_from_nearest_ancestor_license_file(spark):
    header_comment = textwrap.indent(
        textwrap.fill(LONGEST_TEMPLATES["BSD-3-Clause"]), "# "
    )
    repeated_notice = "Released under the MIT License.\nReleased under the MIT License."
    cases = [
        ("app/LICENSE", textwrap.fill(LONGEST_TEMPLATES["MIT"]), "MIT", "license_file"),
        ("app/main.py", "print()", "MIT", "inherited"),
        ("/app//./a/b/c/deep.py", None, "MIT", "inherited"),
        (
            "app/own.py",
            f"# All rights reserved.\n#\n{header_comment}\n\nrun()",
            "BSD-3-Clause",
            "header",
        ),
        ("app/license.py", "def check(): pass", "MIT", "inherited"),
        (
            "app/lib/COPYING.txt",
            LONGEST_TEMPLATES["GPL-2.0"],
            "GPL-2.0",
            "license_file",
        ),
        ("app/lib/LICENSE-MIT", repeated_notice, "MIT", "license_file"),
        ("app/lib/x/y.c", "", "GPL-2.0", "inherited"),
        ("app/odd/LICENSE.md", None, "NOASSERTION", "license_file"),
        ("app/odd/z.c", "", "NOASSERTION", "inherited"),
        ("application/main.py", "print()", None, None),
        (
            "end.txt",
            TextGenerator(11).text(50_000) + "\nAll rights reserved.",
            ALL_RIGHTS_RESERVED,
            "header",
        ),
        *((None, text, None, None) for text in EDGE_CASE_TEXTS),
    ]
    files_df = with_conflicting_columns(
        create_files_df(spark, cases), "license", "file", "directory"
    )
    rows = collect_sorted_by_id(scan_licenses(files_df.union(files_df)))
    assert rows[::2] == rows[1::2]
    assert [(row.license, row.origin) for row in rows[::2]] == [
        entry[2:] for entry in cases
    ]
    assert rows[2 * 7].license_path == "app/lib/COPYING.txt"


def test_ties_break_alphabetically_and_root_license_is_inherited(spark):
    files_df = create_files_df(
        spark, [("LICENSE", "free for all"), ("a/b.txt", "text"), (None, "text")]
    )
    rows = collect_sorted_by_id(
        scan_licenses(files_df, [("Second", "Free for all"), ("First", "Free for all")])
    )
    assert [row.license for row in rows] == ["First", "First", None]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_files_df(spark, [])).collect() == []
