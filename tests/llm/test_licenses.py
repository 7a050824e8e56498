import pyarrow as pa

from foldwise.llm.license_signatures import SIGNATURES, Signature
from foldwise.llm.licenses import LicenseScanner, scan_licenses
from foldwise.llm.words import PUNCTUATION_DELIMITED_WORD, TokenizedTexts
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, plain_words, prose

NOTICES = {
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "https://creativecommons.org/licenses/by-nc-nd/2.5/": ["cc-by-nc-nd-2.5"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "Lesser General Public\n * License as published by the Free Software Foundation; either version 2.1": [
        "lgpl-2.1"
    ],
    "version 3 of the GNU Affero General Public License": ["agpl-3.0"],
    "GPLv2 or SPDX-License-Identifier: Apache-2.0": ["gpl-2.0", "apache-2.0"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT License. All rights reserved.": ["mit", "reserved"],
    "Permission is hereby granted, free of charge, to any person obtaining a copy": [
        "mit"
    ],
    "under the 3-clause BSD license": ["bsd-3-clause"],
    "TOUS DROITS RÉSERVÉS": ["reserved"],
    "© Все права защищены. Wszelkie prawa zastrzeżone. TÜM HAKLARI SAKLIDIR": [
        "reserved"
    ]
    * 3,
    "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or "
    "(at your option) any later version.": ["gpl-3.0-or-later"],
    "GPL-2.0-only WITH Linux-syscall-note, or LGPL-2.1-or-later": [
        "gpl-2.0-only",
        "linux-syscall-note",
        "lgpl-2.1-or-later",
    ],
    "Apache License v2.0 with LLVM Exceptions": ["apache-2.0", "llvm-exception"],
    "The Clear BSD License and BSD-2-Clause-Patent": [
        "bsd-3-clause-clear",
        "bsd-2-clause-patent",
    ],
    "Open Government Licence - Canada; Open Government Licence v3.0": [
        "ogl-canada",
        "ogl-uk-3.0",
    ],
    "Toute reproduction, même partielle, est interdite.": ["reserved"],
    "Mit freundlichen Grüßen from the general public, who hold an Apache helicopter licence": [],
    "acc by the bcc byway": [],
}


def get_unsuppressed_labels(scanner, *texts):
    detections_per_text = scanner.scan(
        TokenizedTexts.split(pa.array(texts), PUNCTUATION_DELIMITED_WORD)
    )
    return [
        [label for _, label, *_, suppressed in detections if not suppressed]
        for detections in detections_per_text
    ]


def test_keeps_most_specific_detection_for_each_notice():
    assert (
        dict(
            zip(NOTICES, get_unsuppressed_labels(LicenseScanner(SIGNATURES), *NOTICES))
        )
        == NOTICES
    )


def test_prefilter_has_no_false_negatives():
    pattern_fragments = [
        part
        for signature in SIGNATURES
        for part in signature.pattern.replace("[cs]", "s").split("|")
    ]
    texts = [
        *NOTICES,
        *{signature.label for signature in SIGNATURES},
        *pattern_fragments,
    ]
    scanner = LicenseScanner(SIGNATURES)
    unfiltered = [
        scanner.detect(" ".join(plain_words(text)), range(len(SIGNATURES)))
        for text in texts
    ]
    assert (
        len(SIGNATURES) > 300
        and scanner.scan(
            TokenizedTexts.split(pa.array(texts), PUNCTUATION_DELIMITED_WORD)
        )
        == unfiltered
    )


def test_overlaps_are_resolved_by_priority_then_containment_then_order():
    patterns = [("a b", 5), ("b c", 5), ("b c d", 5), ("c d e", 9), ("x", 5), ("x", 5)]
    scanner = LicenseScanner(
        [
            Signature(str(i), pattern[0], pattern, priority)
            for i, (pattern, priority) in enumerate(patterns)
        ]
    )
    assert get_unsuppressed_labels(scanner, "a b c", "b c d", "b c d e", "x x") == [
        ["0", "1"],
        ["2"],
        ["3"],
        ["4", "4"],
    ]


def test_scans_full_text_and_reports_word_offsets(spark):
    rows = [(1, f"{prose('long', 100_000)} CC-BY, é cc\nby"), *EDGE_CASE_ROWS]
    actual = scan_licenses(documents(spark, rows, ["detections", "n_words"])).collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        (doc_id, len(plain_words(text))) for doc_id, text in rows
    )
    spans = [
        (row.doc_id, detection.start, detection.end)
        for row in actual
        for detection in row.detections
        if not detection.suppressed
    ]
    assert spans == [(1, 100_000, 100_002), (1, 100_003, 100_005)]
