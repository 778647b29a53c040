import math
import re
from collections import Counter

import pytest

from quotelake.llm.license_templates import TEMPLATES
from quotelake.llm.licenses import scan_licenses
from quotelake.workspace import create_small_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import sort_rows

FULL_TEXTS = dict(reversed(TEMPLATES))


def make_files_df(spark, rows):
    schema = {"repository": "string", "path": "string", "text": "string"}
    return create_small_df(spark, rows, schema).repartition(3)


def make_source_with_header(license_text):
    # The copyright holder is fictional.
    header = "".join(
        f"# {line}\n" for line in ["Copyright 2020 Acme Ltd", *license_text.split("\n")]
    )
    return f"{header}\nimport os\n\nprint(os.name)\n"


def test_detects_license_headers_and_notices(spark):
    license_by_text = {
        make_source_with_header(license_text): spdx
        for spdx, license_text in FULL_TEXTS.items()
    }
    license_by_text |= {
        make_source_with_header(
            "All rights reserved.\n" + FULL_TEXTS["BSD-3-Clause"]
        ): "BSD-3-Clause",
        f"{generate_text(1, 50_000)}\nLicensed under CC BY-NC-SA 4.0.\n{generate_text(2, 50)}": "CC-BY-NC-SA-4.0",
        "// SPDX-License-Identifier: GPL-2.0": "GPL-2.0",
        "Distributed under the MIT licence.": "MIT",
        "You need a driving license, and permission from the owner of the car.": None,
        generate_text(3, 100): None,
    }
    rows = [("r", str(i), text) for i, text in enumerate(license_by_text)]
    actual = {
        int(row.path): row.license
        for row in scan_licenses(make_files_df(spark, rows)).collect()
    }
    assert actual == dict(enumerate(license_by_text.values()))


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "open license open to all"),
        ("B", "closed license to none"),
        ("C", "other"),
    ]
    notice = "An open license to all, all 2.0"

    def count_terms(text):
        words = re.findall(r"[a-z]+|\d\.\d", text.lower())
        return Counter([*words, *zip(words, words[1:])])

    doc_freq = Counter(term for _, text in templates for term in count_terms(text))

    def vectorize(text):
        idf = {term: 1 + math.log(4 / (1 + n)) for term, n in doc_freq.items()}
        weights = {
            term: (1 + math.log(n)) * idf.get(term, 1)
            for term, n in count_terms(text).items()
        }
        return Counter(
            {term: w / math.hypot(*weights.values()) for term, w in weights.items()}
        )

    template_vector = vectorize(templates[0][1])
    cosine = sum(
        weight * template_vector[term] for term, weight in vectorize(notice).items()
    )
    (actual,) = scan_licenses(
        make_files_df(spark, [("r", "f", notice)]), templates, 0.1
    ).collect()
    assert (actual.license, actual.similarity) == ("A", pytest.approx(cosine, abs=1e-6))


def test_files_inherit_from_nearest_licensed_directory(spark):
    mit, isc, apache = (FULL_TEXTS[name] for name in ("MIT", "ISC", "Apache-2.0"))
    cases = [
        (("r", "LICENSE", f"MIT License\n\n{mit}"), ("MIT", "license_file", "LICENSE")),
        (("r", "a.py", "pass"), ("MIT", "inherited", "LICENSE")),
        (("r", "a.py", "pass"), ("MIT", "inherited", "LICENSE")),
        (("r", "/src//./deep/license.py", None), ("MIT", "inherited", "LICENSE")),
        (
            ("r", "src/own.py", make_source_with_header(apache)),
            ("Apache-2.0", "notice", "src/own.py"),
        ),
        (("r", "src/next.py", ""), ("MIT", "inherited", "LICENSE")),
        (("r", "lib/COPYING", isc), ("ISC", "license_file", "lib/COPYING")),
        (
            ("r", "lib/licence.md", apache),
            ("Apache-2.0", "license_file", "lib/licence.md"),
        ),
        (("r", "lib/x/y.c", "y"), ("Apache-2.0 AND ISC", "inherited", "lib/COPYING")),
        (("r", "library/y.c", "y"), ("MIT", "inherited", "LICENSE")),
        (("r", "odd/LICENSE", None), ("NOASSERTION", "license_file", "odd/LICENSE")),
        (("r", "odd/z.c", "z"), ("NOASSERTION", "inherited", "odd/LICENSE")),
        (("r", None, "nowhere"), (None, None, None)),
        (("other", "lib/a.py", "pass"), (None, None, None)),
        ((None, "LICENSE.txt", isc), ("ISC", "license_file", "LICENSE.txt")),
        ((None, "", None), ("ISC", "inherited", "LICENSE.txt")),
    ]
    files_df = with_conflicting_columns(
        make_files_df(spark, [file for file, _ in cases]), "license", "origin"
    )
    actual = scan_licenses(files_df).collect()
    assert_conflicting_columns_preserved(actual)
    columns = ("repository", "path", "license", "origin", "license_path")
    assert sort_rows([row[name] for name in columns] for row in actual) == sort_rows(
        (*file[:2], *expected) for file, expected in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_files_df(spark, [])).collect() == []
