"""Tests for license detection. Notices use real license wording with fictional copyright holders."""

import random

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_rows,
    has_python_udf,
)
from tremorlake.llm import queries
from tremorlake.llm.licenses import scan_licenses

BSD_CLAUSES = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright\n * notice in the documentation.",
    "3. Neither the name of Example Ltd nor those of its contributors may be used to endorse or promote products\n"
    " * derived from this software without specific prior written permission.",
]
GPL = (
    "# This program is free software; you can redistribute it under the terms of the GNU General\n"
    "# Public License as published by the Free Software Foundation; either version 2 of the License"
)
MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software. The above copyright"
    ' notice and this permission notice shall be included in all copies. THE SOFTWARE IS PROVIDED "AS IS".'
)
ADVERTISING_CLAUSE = (
    "3. All advertising materials mentioning features or use of this software must display the following\n"
    "acknowledgement: This product includes software developed by Example Ltd and its contributors."
)
NOTICES = {
    "/* SPDX-License-Identifier: MIT AND GPL-3.0-only */\nint x;": (
        ["GPL-3.0-only", "MIT"],
        "copyleft",
    ),
    "# SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR ISC": (
        ["GPL-2.0-or-later", "ISC"],
        "copyleft",
    ),
    "SPDX-License-Identifier: MIT AND LicenseRef-Made-Up": (
        ["NOASSERTION", "MIT"],
        "unrecognised",
    ),
    "This work is not licensed under the MIT License.": ([], "unrecognised"),
    "Licensed under the MIT License, except for commercial use.": ([], "unrecognised"),
    "No part of this book is in the public domain.": ([], "none"),
    "The study ran under MIT supervision with permission.": ([], "none"),
    "\n".join([*BSD_CLAUSES[:3], ADVERTISING_CLAUSE, BSD_CLAUSES[3]]): (
        ["BSD-4-Clause"],
        "permissive",
    ),
    "\n".join(
        [*BSD_CLAUSES[:3], "3. It must not be used on Sundays.", BSD_CLAUSES[3]]
    ): ([], "unrecognised"),
    "Licensed under CC BY 2.5.": (["CC-BY-2.5"], "permissive"),
    "Licensed under CC BY 2.7.": ([], "unrecognised"),
    "Licensed under version 3 of the GNU General Public License.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "MIT License\nCopyright (c) 2020 Example Ltd\nLicense: ISC\nimport x": (
        ["MIT", "ISC"],
        "permissive",
    ),
    "\n * ".join(BSD_CLAUSES): (["BSD-3-Clause"], "permissive"),
    "\n * ".join(BSD_CLAUSES[:3]): (["BSD-2-Clause"], "permissive"),
    "\n * ".join(reversed(BSD_CLAUSES)): ([], "unrecognised"),
    f"{GPL}.": (["GPL-2.0-only"], "copyleft"),
    f"{GPL}, or\n# (at your option) any later version.": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: LGPL-2.1-or-later": (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    f"© 2020 Example Ltd. All rights reserved.\n\n{MIT}": (
        ["MIT", "All-Rights-Reserved"],
        "permissive",
    ),
    "Prose. Licenced under the Apache Licence, v. 2.0. More prose.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": (
        ["CC-BY-NC-SA-4.0"],
        "non_commercial",
    ),
    "Released under the MIT License. Licensed under CC BY-SA 3.0.": (
        ["CC-BY-SA-3.0", "MIT"],
        "copyleft",
    ),
    "She lost her driving licence.": ([], "unrecognised"),
    "He studied at MIT, turned right, and sold it as is.": ([], "none"),
    "Filler. " * 20_000
    + "This file is dedicated to the public domain.": (
        ["Public-Domain"],
        "public_domain",
    ),
}


def test_detects_licenses_from_ordered_sentences(spark):
    scanned_df = scan_licenses(documents(spark, list(NOTICES), clashing=True))
    actual = collect_by_id(scanned_df)
    assert [
        (actual[i].licenses, actual[i].category) for i in range(len(NOTICES))
    ] == list(NOTICES.values())
    bsd_3_clause_row = actual[list(NOTICES).index("\n * ".join(BSD_CLAUSES))]
    assert bsd_3_clause_row.sentence_ids == [
        "BSDGrant",
        "BSDSource",
        "BSDBinary",
        "BSDEndorse",
    ]
    assert not has_python_udf(scanned_df)


def test_shuffled_negated_and_interleaved_sentences_match_contiguous_sequence_search(
    spark,
):
    *mit_clauses, disclaimer = (
        f"{sentence.rstrip('.')}." for sentence in MIT.split(". ")
    )
    license_clauses = {
        "BSD-4-Clause": [*BSD_CLAUSES[:3], ADVERTISING_CLAUSE, BSD_CLAUSES[3]],
        "BSD-3-Clause": BSD_CLAUSES,
        "BSD-2-Clause": BSD_CLAUSES[:3],
        "MIT": mit_clauses,
    }
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "ISC": "Released under ISC.",
    }
    extra_sentences = [
        "Not licensed under the Apache License, Version 2.0.",
        "Do no harm.",
        disclaimer,
        *notices.values(),
    ]
    rng, cases = random.Random(1), []
    for _ in range(300):
        case = [
            *rng.choice(list(license_clauses.values())),
            disclaimer,
            *rng.choice(list(license_clauses.values())),
        ]
        for _ in range(rng.randrange(4)):
            sentence = (
                rng.choice(extra_sentences)
                if rng.random() < 0.5
                else case.pop(rng.randrange(len(case)))
            )
            case.insert(rng.randrange(len(case) + 1), sentence)
        cases.append(case)

    def expected_licenses(case):
        ends = [
            end
            for end, sentence in enumerate([*case, disclaimer])
            if sentence == disclaimer
        ]
        full_matches = {
            name
            for name, clauses in license_clauses.items()
            for end in ends
            if case[:end][-len(clauses) :] == clauses
        }
        return full_matches | {
            name for name, notice in notices.items() if notice in case
        }

    actual = collect_by_id(
        scan_licenses(
            documents(spark, [rng.choice([" ", "\n# "]).join(case) for case in cases])
        )
    )
    assert [set(actual[doc_id].licenses) for doc_id in range(len(cases))] == list(
        map(expected_licenses, cases)
    )


def test_edge_case_and_duplicate_rows_have_no_license(spark):
    docs_df = documents(
        spark, EDGE_CASE_TEXTS, [None, *[1] * (len(EDGE_CASE_TEXTS) - 1)]
    )
    assert [row[1:] for row in scan_licenses(docs_df).collect()] == [
        ([], [], None, "none")
    ] * len(EDGE_CASE_TEXTS)
    assert scan_licenses(docs_df.limit(0)).count() == 0


def test_sample_corpus_licenses_match_embedded_notices(spark, sample_dir):
    notices = {
        "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "MIT": "Released under the MIT License.",
        "All-Rights-Reserved": "All rights reserved.",
    }
    actual = collect_by_id(queries.license_scan(spark, sample_dir))
    for row in read_rows(sample_dir, "documents"):
        assert actual[row["doc_id"]].licenses == ",".join(
            name for name, notice in notices.items() if notice in row["text"]
        )
