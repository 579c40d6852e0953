"""Test that license detection ignores formatting but requires the full text. Copyright holders are fictional."""

import re
import textwrap
from pathlib import Path

import pytest

from batchgate.llm import licenses, queries
from batchgate.llm.known_licenses import DIGESTS, TEXTS
from batchgate.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_corpus_df,
    add_noise_rows,
)

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "All-Rights-Reserved",
}


def rewrap_text(text, width, prefix):
    paragraphs = (
        textwrap.fill(" ".join(part.split()), width) for part in text.split("\n\n")
    )
    return textwrap.indent("\n\n".join(paragraphs), prefix, lambda _: True)


def test_query_detects_license_notices(spark, corpus_dir, texts):
    actual = collect_by_id(queries.license_scan(spark, corpus_dir))
    assert {doc_id: row["licenses"] for doc_id, row in actual.items()} == {
        doc_id: sorted(
            {NOTICES[line] for line in (text or "").split("\n") if line in NOTICES}
        )
        for doc_id, text in texts.items()
    }


def test_ignores_formatting_spelling_variants_and_copyright_lines(spark):
    bsd, mit = TEXTS["BSD-3-Clause"], TEXTS["MIT"]
    cases = [
        *TEXTS.items(),
        (
            "MIT",
            f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2019-2031 Made Up Ltd.\r\n\r\n{mit}\r\n",
        ),
        (
            "MIT",
            f"© Nobody\n{mit.upper().replace('SUBLICENSE', 'SUB-LICENCE').replace(chr(34), '”')}",
        ),
        (
            "MIT",
            f"Copyright <YEAR> <COPYRIGHT HOLDER>\n{mit.replace(' and this', ' & this')}",
        ),
        (
            "BSD-3-Clause",
            f"Copyright 2001 Nobody\nAll rights reserved.\n\n{bsd.replace('HOLDER OR', 'OWNER OR')}",
        ),
        (
            "BSD-3-Clause",
            bsd.replace("1. ", " * ").replace("2. ", "(b) ").replace("3. ", "iii) "),
        ),
        *(
            ("BSD-3-Clause", rewrap_text(bsd, width, " * "))
            for width in range(30, 90, 3)
        ),
        (
            "Apache-2.0",
            rewrap_text(TEXTS["Apache-2.0"].replace("http:", "https:"), 70, "# "),
        ),
    ]
    actual = collect_by_id(
        scan_licenses(
            create_corpus_df(
                spark, {doc_id: text for doc_id, (_, text) in enumerate(cases)}
            )
        )
    )
    assert [actual[doc_id]["license"] for doc_id in range(len(cases))] == [
        name for name, _ in cases
    ]


def test_modified_truncated_and_mentioned_licenses_do_not_match(spark):
    mit = TEXTS["MIT"]
    texts = [
        *EDGE_CASE_TEXTS,
        mit.replace("without restriction", "with restriction"),
        mit[:-40],
        f"{mit} It shall be used for testing only.",
        "Not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Copyright 2020 Nobody",
        "#" * 300_000,
    ]
    actual = collect_by_id(
        scan_licenses(create_corpus_df(spark, add_noise_rows(dict(enumerate(texts)))))
    )
    assert [
        (actual[doc_id]["license"], actual[doc_id]["licenses"]) for doc_id in actual
    ] == [(None, [])] * len(texts)


def test_detects_licenses_embedded_in_a_longer_document(spark):
    text = f"Some prose.\n\n{TEXTS['MPL-2.0']}\n\nMore prose.\n// SPDX-License-Identifier: 0BSD\nThe end."
    (row,) = scan_licenses(create_corpus_df(spark, {1: text})).collect()
    assert (row.license, row.licenses) == (None, ["0BSD", "MPL-2.0"])


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_custom_catalog_with_and_without_broadcast(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(licenses, "BROADCAST_ROWS", broadcast_rows)
    entries = [
        ("B", "Share and enjoy."),
        ("A", "share & enjoy"),
        ("A", "share & enjoy"),
        ("C", None),
        (None, "x"),
    ]
    catalog_df = spark.createDataFrame(entries, "license string, text string")
    actual = collect_by_id(
        scan_licenses(
            create_corpus_df(spark, {1: "SHARE, AND ENJOY!", 2: "", 3: "x"}), catalog_df
        ).drop("digest")
    )
    no_match = {"license": None, "licenses": []}
    assert actual == {
        1: {"license": "A", "licenses": ["A", "B"]},
        2: no_match,
        3: no_match,
    }


def test_version_number_is_not_parsed_as_a_list_marker(spark):
    notice = "Licensed under the GNU General Public License, version"
    actual = collect_by_id(
        scan_licenses(
            create_corpus_df(
                spark, {2: f"{notice} 2. ", 3: f"{notice}\n3.", 4: f"{notice} 4."}
            )
        )
    )
    assert [actual[version]["license"] for version in (2, 3, 4)] == [
        "GPL-2.0-only",
        "GPL-3.0-only",
        None,
    ]


def test_digests_match_published_licenses_regardless_of_line_wrapping(spark):
    file_names = {
        name: re.sub(r"(?<=GPL-\d)\.0-only|-only|-1\.0-Perl", "", name)
        for name, _ in DIGESTS
    }
    paths = {
        name: Path("/usr/share/common-licenses", file_name)
        for name, file_name in file_names.items()
    }
    if not all(map(Path.exists, paths.values())):
        pytest.skip("This system does not have the texts of the common licences")
    cases = []
    for name, path in paths.items():
        full_text = path.read_text()
        paragraphs = full_text.split("\n\n")
        rewrapped = (
            part if re.search(r"Copyright [(\[]", part) else rewrap_text(part, 55, "# ")
            for part in paragraphs
        )
        terms = "".join(full_text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [
            (name, full_text),
            (name, terms),
            (name, "\n\n".join(rewrapped)),
            (None, full_text.replace(" not ", " ", 1)),
        ]
    actual = collect_by_id(
        scan_licenses(
            create_corpus_df(
                spark, {doc_id: text for doc_id, (_, text) in enumerate(cases)}
            )
        )
    )
    assert [actual[doc_id]["license"] for doc_id in range(len(cases))] == [
        name for name, _ in cases
    ]
    assert {
        (row["license"], row["digest"]) for row in actual.values() if row["license"]
    } == set(DIGESTS)
