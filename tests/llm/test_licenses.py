"""Test the licence classifier on synthetic notices and sentences not seen during training."""

import pytest

from cashweir.llm.licenses import scan_licenses, train_license_model
from cashweir.llm.queries import license_scan, read_corpus_table
from tests.llm.texts import EDGE_CASE_ROWS, to_sorted_tuples

NOTICES = {
    "This project is licensed under the MIT license; see the LICENSE file for details.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
    "documentation files, to deal\nin the Software without restriction, including the rights to use.": "MIT",
    "The Frobnicator is licensed under the Apache License (version 2).": "Apache",
    "Distributed under the GNU General Public License, version 2 or later.": "GPL",
    "Our parser is licensed under the GNU Lesser General Public License.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "Photo licensed under CC BY 2.0.": "CC-BY",
    "Content is licensed under CC BY-SA 3.0 unless noted.": "CC-BY-SA",
    "These slides are licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "Licensed under a Creative Commons Attribution-NoDerivatives 3.0 License.": "CC-BY-ND",
    "© 2031 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "The author has dedicated this work to the public domain.": "public-domain",
}
NON_LICENSE_TEXTS = [
    "His fishing license expired, and he was released without charge.",
    "Public rights of way are reserved for all walkers.",
    "MIT researchers released a study of the general public.",
    "The Apache helicopter is a newer version.",
    "Licensed under the Frobnicator License, version 9.",
    "Commons are a creative way to share land.",
]


@pytest.fixture(scope="module")
def model(spark, sample_bank):
    return train_license_model(read_corpus_table(spark, sample_bank))


def collect_license_families(df, model) -> dict:
    return dict(scan_licenses(df, model).select("text", "licenses").collect())


def test_unseen_notices_are_classified_by_family(table, model):
    predictions = collect_license_families(table(enumerate(NOTICES)), model)
    assert all(predictions[text] in ([], [family]) for text, family in NOTICES.items())
    assert sum(map(len, predictions.values())) >= 0.9 * len(NOTICES)


def test_ordinary_text_and_unknown_licenses_are_not_matched(table, model):
    assert collect_license_families(
        table(enumerate(NON_LICENSE_TEXTS)), model
    ) == dict.fromkeys(NON_LICENSE_TEXTS, [])


def test_every_paragraph_of_a_long_text_is_scanned(table, model):
    text = (
        "Released under the MIT License.\n"
        + "Some filler about work.\n\n" * 20_000
        + "All rights reserved."
    )
    (row,) = scan_licenses(table([(1, text)]), model).collect()
    assert [
        (notice.paragraph, notice.family, notice.similarity) for notice in row.notices
    ] == [(0, "MIT", 1), (20_001, "proprietary", 1)]
    assert all(0.8 < notice.probability <= 1 for notice in row.notices)


def test_edge_case_rows_and_empty_input(table, model):
    scan_df = scan_licenses(table(EDGE_CASE_ROWS), model).select(
        "doc_id", "notices", "licenses", "row"
    )
    assert to_sorted_tuples(scan_df.collect()) == to_sorted_tuples(
        (doc_id, [], [], "own") for doc_id, _ in EDGE_CASE_ROWS
    )
    assert scan_licenses(table([]), model).collect() == []


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_model_trains_on_empty_or_edge_case_corpus(table, rows):
    notice = "Licensed under the MIT License."
    assert collect_license_families(
        table([(1, notice)]), train_license_model(table(rows))
    ) == {notice: ["MIT"]}


def test_sample_corpus_is_scanned_without_python_udfs_or_shuffle(
    spark, larger_bank, capsys
):
    keywords = {
        "Apache License": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "General Public": "GPL",
        "MIT License": "MIT",
        "rights reserved": "proprietary",
    }
    texts = dict(
        read_corpus_table(spark, larger_bank).select("doc_id", "text").collect()
    )
    report_df = license_scan(spark, larger_bank)
    assert dict(report_df.select("doc_id", "licenses").collect()) == {
        doc_id: [family for keyword, family in keywords.items() if keyword in text]
        for doc_id, text in texts.items()
    }
    report_df.explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
