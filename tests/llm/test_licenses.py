"""Licenses are detected by TF-IDF cosine similarity and inherited from the nearest license file."""

import random
import re
from collections import Counter
from math import hypot, log

import pytest

from duewatch.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from duewatch.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from duewatch.sources.literals import create_literal_df
from tests.helpers import collect_by_key
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

MIT = "Released under the MIT License."
APACHE = "Apache License\nVersion 2.0"

# A synthetic source file.
GPL_SOURCE = """\
# Copyright 2020 Example Authors
# All rights reserved.
#
# Frobnicate is free software; you can redistribute it and/or modify it
# under the terms of the GNU General Public Licence as published by the Free
# Software Foundation; either version 2 of the Licence, or any later version.

print("hello")
"""


def run_license_scan(spark, rows):
    return scan_licenses(
        create_literal_df(spark, "path string, text string", rows).repartition(3)
    )


def best_template(line: str) -> tuple[str | None, float | None]:
    def count_terms(text: str) -> Counter:
        return Counter(re.findall(r"\d+(?:\.\d+)?|[^\W\d]+", text.lower()))

    doc_freq = Counter(
        term for template in TEMPLATES for term in count_terms(template.text)
    )

    def compute_tfidf(text: str) -> dict[str, float]:
        weights = {
            term: (1 + log(count))
            * (1 + log((1 + len(TEMPLATES)) / (1 + doc_freq[term])))
            for term, count in count_terms(text).items()
        }
        norm = hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    line_vector = compute_tfidf(line)
    similarities = [
        (
            name,
            round(
                sum(
                    line_vector.get(term, 0) * weight
                    for term, weight in compute_tfidf(text).items()
                ),
                6,
            ),
        )
        for name, text in TEMPLATES
    ]
    matches = [
        (name == ALL_RIGHTS_RESERVED, -score, name, score)
        for name, score in similarities
        if score >= 0.75
    ]
    return min(matches)[2:] if matches else (None, None)


def test_cosine_similarities_match_brute_force(spark):
    rng = random.Random(1)
    lines = [template.text for template in TEMPLATES]
    lines += [
        " ".join(w for w in line.split() if rng.random() < 0.7) + " zzz"
        for line in lines
    ]
    rows = [(str(i), line) for i, line in enumerate(lines)]
    actual = collect_by_key(
        run_license_scan(spark, rows), "path", "license", "license_cosine"
    )
    assert actual == {
        path: pytest.approx(best_template(line), abs=2e-6) for path, line in rows
    }
    assert [actual[str(i)] for i in range(len(TEMPLATES))] == [
        (t.license, 1) for t in TEMPLATES
    ]


def test_detects_headers_at_any_position_without_false_positives(spark):
    notices = {
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "// SPDX-License-Identifier: BSD-3-Clause": "BSD-3-Clause",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    expected = {
        f"{generate_prose(1, 30)}\n{line}\n{generate_prose(2, 30)}": name
        for line, name in notices.items()
    }
    expected |= {GPL_SOURCE: "GPL-2.0", f"{generate_prose(3, 100_000)}\n{MIT}": "MIT"}
    expected |= dict.fromkeys(
        [*EDGE_CASE_TEXTS, "Mit.", "Mit mit the.", "A driving license", "2.0"]
    )
    rows = [(str(i), text) for i, text in enumerate(expected)]
    actual = collect_by_key(run_license_scan(spark, rows), "path", "license")
    assert [actual[path] for path, _ in rows] == list(expected.values())


def test_file_inherits_from_nearest_license_file(spark):
    rows = [
        ("repo/LICENSE", MIT),
        ("repo/a/b/deep.py", "code"),
        ("./repo//empty.py", None),
        ("repo/own.py", GPL_SOURCE),
        ("repo/vendor/COPYING.txt", APACHE),
        ("repo/vendor/x/lib.py", ""),
        ("repo/vendored/lib.py", "code"),
        ("repo/closed/LICENSE", "Ask us first."),
        ("repo/closed/secret.py", "code"),
        ("elsewhere/free.py", "code"),
        (None, "code"),
    ]
    assert collect_by_key(
        run_license_scan(spark, rows),
        "path",
        "license",
        "license_origin",
        "license_path",
    ) == {
        "repo/LICENSE": ("MIT", "license_file", "repo/LICENSE"),
        "repo/a/b/deep.py": ("MIT", "inherited", "repo/LICENSE"),
        "./repo//empty.py": ("MIT", "inherited", "repo/LICENSE"),
        "repo/own.py": ("GPL-2.0", "header", "repo/own.py"),
        "repo/vendor/COPYING.txt": (
            "Apache-2.0",
            "license_file",
            "repo/vendor/COPYING.txt",
        ),
        "repo/vendor/x/lib.py": ("Apache-2.0", "inherited", "repo/vendor/COPYING.txt"),
        "repo/vendored/lib.py": ("MIT", "inherited", "repo/LICENSE"),
        "repo/closed/LICENSE": (UNKNOWN_LICENSE, "license_file", "repo/closed/LICENSE"),
        "repo/closed/secret.py": (UNKNOWN_LICENSE, "inherited", "repo/closed/LICENSE"),
        "elsewhere/free.py": (None, None, None),
        None: (None, None, None),
    }


def test_ties_and_duplicate_rows_do_not_cause_join_fan_out(spark):
    apache_notice = "Licensed under the Apache License, Version 2.0."
    rows = [
        ("LICENSE-MIT", MIT),
        ("LICENSE-MIT", MIT),
        ("LICENSE-APACHE", apache_notice),
        ("a", "x"),
    ]
    actual = run_license_scan(
        spark, [*rows, ("a", "x"), ("a", MIT), (None, MIT), (None, None)]
    ).collect()
    assert Counter((row.path, row.license) for row in actual) == {
        ("LICENSE-MIT", "MIT"): 2,
        ("LICENSE-APACHE", "Apache-2.0"): 1,
        ("a", "Apache-2.0"): 2,
        ("a", "MIT"): 1,
        (None, "MIT"): 1,
        (None, None): 1,
    }
