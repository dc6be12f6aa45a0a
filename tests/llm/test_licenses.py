"""Licences by their sentences."""

from __future__ import annotations

import re
import textwrap

from made_up import prose, table
from pyspark.sql import functions as F

from postlens.llm import licenses

MIT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""

BSD_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""


def _found(spark, texts) -> list[list[str]]:
    rows = table(spark, texts).select("doc_id", licenses.licenses(licenses.sentence_ids(F.col("text"))).alias("l")).orderBy("doc_id")
    return [r.l for r in rows.collect()]


def test_notices_and_full_texts(spark):
    endorsement = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
    texts = [
        f"{prose(1)}\nReleased under the MIT License.\n{prose(2)}",
        "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0!",
        MIT,
        BSD_2,
        BSD_2 + endorsement,
        f"Licensed under CC BY-NC 4.0.\n{BSD_2}\nLicensed under CC BY-NC 4.0.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "the license is a permission to redistribute",
    ]
    assert _found(spark, texts) == [
        ["MIT"], ["Apache-2.0"], ["MIT"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["BSD-2-Clause", "CC-BY-NC-4.0"],
        ["GPL-3.0-or-later"], [],
    ]


def test_usual_notices_in_their_original_wording(spark):
    gpl = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""
    newer = gpl.replace("software;", "software:").replace("Foundation;", "Foundation,").replace("version 2", "version 3")
    dense = BSD_2.replace("\n\n", "\n")
    texts = [gpl, newer, mpl, "/* " + mpl.replace("\n", "\n * "), apache, dense, "/* " + dense.replace("\n", "\n * ")]
    assert _found(spark, texts) == [
        ["GPL-2.0-or-later"], ["GPL-3.0-or-later"], ["MPL-2.0"], ["MPL-2.0"], ["Apache-2.0"], ["BSD-2-Clause"], ["BSD-2-Clause"],
    ]


def test_every_licence_at_every_line_width(spark):
    gnu = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    )
    notices = {
        "MIT": MIT.split("\n\n", 1)[1],
        "BSD-2-Clause": BSD_2,
        "GPL-3.0-or-later": gnu.format("General Public License", "3"),
        "LGPL-2.1-or-later": gnu.format("Lesser General Public License", "2.1"),
        "AGPL-3.0-or-later": gnu.format("Affero General Public License", "3"),
        "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "CC0-1.0": "This work is licensed under the CC0 1.0 Universal License.",
        "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    }
    texts, expected = [], []
    for licence, notice in notices.items():
        for width in range(60, 101):
            wrapped = "\n\n".join(textwrap.fill(part, width) for part in notice.strip().split("\n\n"))
            texts.append(f"Copyright 2020 Somebody\n{wrapped}\n{prose(width)}")
            expected.append([licence])
    assert _found(spark, texts) == expected


def test_tags_and_sentences_of_readme_files(spark):
    for form in ("// SPDX-License-Identifier: {}\nint x;", "It works. This project is licensed under the {} - see the LICENSE file for details."):
        assert _found(spark, [form.format(name) for name in licenses.NAMES]) == [[name] for name in licenses.NAMES]
    texts = ["Licensed under the Apache License 2.0.", "SPDX-License-Identifier: MIT-0", "Nothing here is licensed under the MIT License."]
    assert _found(spark, texts) == [["Apache-2.0"], [], []]


def test_odd_rows(spark):
    assert _found(spark, [None, "", "\n\n", prose(1, 50_000) + "\nReleased under the MIT License."]) == [[], [], [], ["MIT"]]
    assert _found(spark, []) == []


def test_every_known_sentence_is_normalised_marked_and_used():
    used = {i for _, needed in licenses.RULES for i in needed}
    for sentence, name in (licenses.SENTENCES | licenses.NOTICES).items():
        assert sentence == re.sub(r"[^a-z0-9]+", " ", sentence).strip()
        assert name in used, name
    assert all(any(mark in sentence for mark in licenses.MARKS) for sentence in licenses.SENTENCES)
