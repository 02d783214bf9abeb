"""Test license detection on held-out texts."""

import pytest

from brickwatch.llm import licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_native_plan,
    documents,
    generate_text,
)
from tests.support import table, values

NOTICES = [
    ("MIT", "This project is released under the MIT license; see COPYING."),
    ("MIT", "// SPDX-License-Identifier: MIT"),
    (
        "Apache",
        "(c) Acme. All rights reserved. LICENSED UNDER THE APACHE LICENSE, VERSION 2.0",
    ),
    (
        "GPL",
        "# Frobnicate is distributed under the terms of the GNU General\n# Public License v3.",
    ),
    (
        "LGPL",
        "Our bindings are licensed under the GNU Lesser General Public License 2.1.",
    ),
    ("AGPL", "The backend is released under the GNU Affero General Public License."),
    ("BSD", "Code is distributed under the terms of the BSD 3-Clause license."),
    ("CC-BY", "Photo by Kim, licensed under CC BY 4.0."),
    ("CC-BY-NC", "Photo by Kim, licensed under CC BY-NC 4.0."),
    ("CC-BY-SA", "Wiki text is available under CC BY-SA 4.0; other terms may apply."),
    ("proprietary", "© 2024 Acme Ltd. All Rights Reserved"),
]

MENTIONS = [
    "She studied at MIT and lost her fishing license there.",
    "The Apache tribes defended their rights.",
    "Er kommt mit seinem Hund.",
    "The film was released under a different title.",
    "The general public was not admitted to the House of Commons.",
    "Licensed under the Frobnicator Community Agreement.",
]


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train_default_classifier(spark)


def test_confirms_license_notices_but_not_mentions(model):
    paragraphs = [text for _, text in NOTICES] + MENTIONS
    rows = enumerate(
        f"{generate_text(text, 30)}.\n{text}\n\n{generate_text(0, 9)}"
        for text in paragraphs
    )
    result = licenses.scan_licenses(documents(rows), model)
    detections = result.collect()
    confirmed = sorted(
        (row.doc_id, row.paragraph_no, row.family)
        for row in detections
        if row.confirmed
    )
    assert confirmed == [
        (doc_id, 1, family) for doc_id, (family, _) in enumerate(NOTICES)
    ]
    assert all(
        0 <= row.unknown_probability < row.probability <= 1 for row in detections
    )
    assert len(detections) <= len(NOTICES) + 1
    assert_native_plan(result)


def test_reports_each_notice_once_for_edge_case_rows(model):
    notice = "Released under the MIT License."
    rows = [
        (None, notice),
        (1, notice),
        (1, notice),
        (2, f"{generate_text(0, 30_000)} {notice}"),
    ]
    result = licenses.scan_licenses(documents(rows + EDGE_CASE_ROWS), model)
    assert values(result, "doc_id", "template") == [
        (1, notice),
        (2, notice),
        (None, notice),
    ]
    assert licenses.scan_licenses(documents([]), model).count() == 0


def test_training_requires_unknown_class(spark):
    examples = table(
        "family string, text string", ("MIT", "the MIT License"), ("unknown", None)
    )
    with pytest.raises(ValueError, match="unknown"):
        licenses.train_license_classifier(examples, examples)
