"""Tests for license notice detection and classification, including wordings not seen in training."""

import tracemalloc

import pyarrow as pa
import pytest

from sirenlake.llm import licenses, queries
from sirenlake.llm.license_notices import standard_templates
from tests.llm.support import (
    assert_extra_columns_preserved,
    collect_by_id,
    make_documents_df,
    make_edge_case_records,
    generate_text,
    make_record,
    read_shared_table,
    with_extra_columns,
)
from tests.support import data_dir

# Synthetic notices that use real license names; the copyright holders are fictional.
UNSEEN_NOTICES = {
    "Widgetry is released under the MIT license; see the file COPYING.": "MIT",
    "Copyright 2011 Example Corp. All rights reserved. Licensed under the Apache License, Version 2.0.": "Apache",
    "# This program is free software; you can redistribute it and/or modify\n# it under the terms of the GNU General "
    "Public License as published by\n# the Free Software Foundation.": "GPL",
    "This library is distributed under the terms of the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photo by A. Nonymous, licensed under CC BY-SA 4.0, cropped.": "CC-BY-SA",
    "LICENSED!! UNDER!! CC!! BY-NC!! 4.0.!!": "CC-BY-NC",
    "This article is licenced under a Creative Commons Attribution 4.0 International Licence.": "CC-BY",
    "© 2020 Nobody Ltd. All Rights Reserved": "proprietary",
    "This font is licensed under the Frobnicator Community License, version 7.": "unknown",
    "Released under the Sleepy Cat License.": "unknown",
    "The pilot's license was suspended under the new rules.": None,
    "Researchers at MIT released a general report to the public.": None,
    "We reserved all of the tables on the right.": None,
}
# Synthetic paragraphs, each mapped to all the licenses it grants.
MULTI_LICENSE_NOTICES = {
    "SPDX-License-Identifier: MIT\nSPDX-License-Identifier: GPL-3.0": ["MIT", "GPL"],
    "// SPDX-License-Identifier: Apache-2.0 OR MIT": ["Apache", "MIT"],
    "Licensed under the MIT License or, at your option, the Apache License, Version 2.0.": [
        "MIT",
        "Apache",
    ],
    "SPDX-License-Identifier: (MIT AND Zlib)": ["MIT", "unknown"],
    "Dual licensed under the MIT and BSD licenses.": ["MIT", "BSD"],
    "Released under MPL-2.0, the GNU GPL or the GNU LGPL.": ["MPL", "GPL", "LGPL"],
    "All rights reserved. Text is available under CC BY-SA 4.0. Code is released under ISC.": [
        "CC-BY-SA",
        "ISC",
    ],
    "Released under the Sleepy Cat License or the MIT License.": ["unknown", "MIT"],
    "Licensed under the Apache License, Version 2.0. It was written by researchers at MIT.": [
        "Apache"
    ],
    "Licensed under the Apache License, Version 2.0; see http://www.apache.org/licenses/LICENSE-2.0": [
        "Apache"
    ],
}
SHARED_NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def classifier():
    return licenses.LicenseClassifier(
        [
            f"{generate_text(seed, 8)} of the {generate_text(-seed, 8)}"
            for seed in range(200)
        ]
    )


def detect_license_families(classifier, text: str) -> list[str]:
    return [
        notice["family"] for notice in classifier.scan(pa.array([text.encode()]))[0]
    ]


@pytest.mark.parametrize("notice", UNSEEN_NOTICES, ids=lambda notice: notice[:30])
def test_unseen_notices_are_classified_or_marked_unknown(classifier, notice):
    expected = UNSEEN_NOTICES[notice]
    assert detect_license_families(
        classifier, f"{generate_text(1)}\n\n{notice}\n\n{generate_text(2)}"
    ) == [expected] * bool(expected)


@pytest.mark.parametrize(
    "notice", MULTI_LICENSE_NOTICES, ids=lambda notice: notice[-30:]
)
def test_detects_all_licenses_in_paragraph(classifier, notice):
    assert (
        detect_license_families(
            classifier, f"{generate_text(1)}\n\n{notice}\n\n{generate_text(2)}"
        )
        == MULTI_LICENSE_NOTICES[notice]
    )


def test_standard_templates_have_high_recall_and_no_misclassifications(classifier):
    results = [
        (detect_license_families(classifier, text), family)
        for family, texts in standard_templates().items()
        for text in texts
    ]
    assert all(predicted in ([family], ["unknown"]) for predicted, family in results)
    assert sum(predicted == [family] for predicted, family in results) > 0.97 * len(
        results
    )


def test_scans_edge_case_documents_without_truncation(spark, classifier):
    text = f"Ünïcödé.\nAll rights reserved.\n{generate_text(3, 50_000)}\nReleased under the MIT License."
    docs = with_extra_columns(
        make_documents_df(spark, [*make_edge_case_records(), make_record(99, text)]),
        "notices",
        "licenses",
    )
    rows = licenses.scan_licenses(docs, classifier).collect()
    assert len(rows) == len(make_edge_case_records()) + 1
    assert_extra_columns_preserved(rows)
    (row,) = (row for row in rows if row.notices)
    assert row.licenses == ["MIT", "proprietary"]
    paragraphs = [
        text.encode()[notice.start : notice.stop].strip() for notice in row.notices
    ]
    assert paragraphs == [b"All rights reserved.", b"Released under the MIT License."]


def test_peak_memory_is_bounded_for_text_with_many_paragraphs(classifier):
    filler = "Zzz.\n" * 150_000
    tracemalloc.start()
    try:
        families = detect_license_families(
            classifier,
            f"{filler}All rights reserved.\n{filler}Released under the MIT License.",
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert families == ["proprietary", "MIT"] and peak_bytes < 40 * 2**20


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert (
        licenses.scan_licenses(
            docs, licenses.LicenseClassifier(licenses.sample_prose(docs))
        ).collect()
        == []
    )


def test_sample_prose_limits_sample_size_and_text_length(spark):
    assert (
        len(
            licenses.sample_prose(
                make_documents_df(
                    spark, [make_record(i, generate_text(i)) for i in range(400)]
                ),
                15,
            )
        )
        == 15
    )
    assert (
        max(
            map(
                len,
                licenses.sample_prose(
                    make_documents_df(spark, make_edge_case_records()), max_chars=200
                ),
            )
        )
        <= 200
    )


def test_report_lists_expected_licenses_for_each_document(spark):
    report = collect_by_id(queries.license_findings(spark, data_dir("sf0.01")))
    for doc in read_shared_table():
        expected = sorted(
            family for notice, family in SHARED_NOTICES.items() if notice in doc["text"]
        )
        assert report[doc["doc_id"]].licenses == ",".join(expected)
