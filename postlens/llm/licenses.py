"""Recognise licences by their sentences.

A text is normalised into lower-case words, with breaks where lines and
sentences end.  Known licence sentences are found where they begin and end at
such breaks, wherever their own lines are wrapped.  The identifiers found, in
text order, are matched against ordered rules; a rule that fits takes its
sentences, and later rules see the rest.  Everything is a Spark expression over
the text column.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Names that texts give to licences, normalised, beside their SPDX identifiers.
NAMES = {
    "MIT": ["mit license"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license"],
    "ISC": ["isc license"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0"],
    "EPL-2.0": ["eclipse public license version 2 0", "eclipse public license 2 0", "eclipse public license v 2 0"],
    "GPL-2.0-only": ["gnu general public license version 2", "gnu general public license v2 0", "gnu gpl version 2"],
    "GPL-3.0-only": ["gnu general public license version 3", "gnu general public license v3 0", "gnu gpl version 3"],
    "LGPL-2.1-only": ["gnu lesser general public license version 2 1", "gnu lesser general public license v2 1"],
    "LGPL-3.0-only": ["gnu lesser general public license version 3", "gnu lesser general public license v3 0"],
    "AGPL-3.0-only": ["gnu affero general public license version 3", "gnu affero general public license v3 0"],
    "CC0-1.0": ["creative commons zero v1 0 universal license", "cc0 1 0 universal license"],
    "CC-BY-4.0": ["creative commons attribution 4 0 international license"],
    "CC-BY-SA-4.0": ["creative commons attribution sharealike 4 0 international license"],
    "CC-BY-NC-4.0": ["creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-ND-4.0": ["creative commons attribution noderivatives 4 0 international license"],
    "Unlicense": ["unlicense"],
    "GPL-2.0-or-later": [],
    "GPL-3.0-or-later": [],
    "LGPL-2.1-or-later": [],
    "LGPL-3.0-or-later": [],
    "AGPL-3.0-or-later": [],
}

#: How texts say that they are under the licence whose name or tag follows.
_NOTICE = (
    r"(?:this (?:project|work|software|code|program) is )?(?:licensed|released|distributed|available) under (?:the |a )?"
    r"|spdx license identifier "
)


def _normalised(name: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", name.lower()).strip()


#: Licence name or tag, normalised, to the identifier of a sentence that says that a text is under that licence.
NOTICES = {name: f"{licence}-notice" for licence, names in NAMES.items() for name in [_normalised(licence), *names]}


def _gnu_grant(licence: str, version: str) -> str:
    return (
        f"you can redistribute it and or modify it under the terms of the gnu {licence} as published by the free software "
        f"foundation either version {version} of the license or at your option any later version"
    )


#: Normalised sentence (lower case, words only) to its identifier.
SENTENCES = {
    "you may not use this file except in compliance with the license": "apache-compliance",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-condition",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorsement",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "MPL-2.0-notice",
    "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0": "EPL-2.0-notice",
    "this is free and unencumbered software released into the public domain": "Unlicense-notice",
    _gnu_grant("general public license", "2"): "GPL-2.0-or-later-notice",
    _gnu_grant("general public license", "3"): "GPL-3.0-or-later-notice",
    _gnu_grant("lesser general public license", "2 1"): "LGPL-2.1-or-later-notice",
    _gnu_grant("lesser general public license", "3"): "LGPL-3.0-or-later-notice",
    _gnu_grant("affero general public license", "3"): "AGPL-3.0-or-later-notice",
}

#: Licence and the sentences it needs, in this order; others may lie between them. Longer rules come first.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["Apache-2.0-notice", "apache-compliance"]),
    ("MIT", ["MIT-notice", "mit-grant", "mit-condition"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("ISC", ["isc-grant"]),
    *[(licence, [f"{licence}-notice"]) for licence in NAMES],
]

#: Every known sentence has one of these; texts without any are not searched.
MARKS = ("licen", "permission", "permitted", "redistribut", "endorse", "public domain", "released under", "distributed under", "available under")

#: Ends of lines and sentences, dashes between words, and brackets.
_BREAK = r"\n|[.;:!?](?=\s)|\s[-\u2013\u2014]+(?=\s)|[()]"


def _known() -> str:
    """Pattern of all known sentences between breaks.

    A break may also lie between any two of their words, as lines are wrapped
    anywhere and some sentences hold such marks themselves.
    """
    names, sentences = ("|".join(sorted(known, key=len, reverse=True)) for known in (NOTICES, SENTENCES))
    return rf"(?:^|\n)((?:{_NOTICE})(?:{names})|{sentences})(?=\n|\z)".replace(" ", r"[ \n]")


def sentence_ids(text: Column) -> Column:
    """Identifiers of the text's licence sentences, in order; empty for null."""
    known = F.create_map(*[F.lit(x) for pair in (NOTICES | SENTENCES).items() for x in pair])
    lowered = F.lower(text)
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | lowered.contains(mark)
    broken = F.regexp_replace(lowered, _BREAK, "\n")
    words = F.regexp_replace(F.regexp_replace(broken, r"[^\p{L}\p{N}\n]+", " "), r" ?\n[ \n]*", "\n")
    found = F.regexp_extract_all(F.trim(words), F.lit(_known()), F.lit(1))
    named = F.transform(found, lambda sentence: F.regexp_replace(F.translate(sentence, "\n", " "), f"^(?:{_NOTICE})", ""))
    ids = F.transform(named, lambda name: F.element_at(known, name))
    return F.when(marked, ids).otherwise(F.array().cast("array<string>"))


def licenses(ids: Column) -> Column:
    """Licences of a sequence of sentence identifiers, each once, in the order of RULES."""
    rules = []
    for name, needed in RULES:
        pattern = "(.*?)".join(f"<{i}>" for i in needed)
        between = "".join(f"${k}" for k in range(1, len(needed)))
        rules.append(F.struct(F.lit(name).alias("name"), F.lit(pattern).alias("pattern"), F.lit(between).alias("rest")))

    def apply(state: Column, rule: Column) -> Column:
        fits = F.regexp_like(state["left"], rule["pattern"])
        return F.struct(
            F.when(fits, F.regexp_replace(state["left"], rule["pattern"], rule["rest"])).otherwise(state["left"]).alias("left"),
            F.when(fits, F.concat(state["found"], F.array(rule["name"]))).otherwise(state["found"]).alias("found"),
        )

    sequence = F.array_join(F.transform(ids, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")
    start = F.struct(sequence.alias("left"), F.array().cast("array<string>").alias("found"))
    matched = F.aggregate(F.array(*rules), start, apply, lambda state: F.array_distinct(state["found"]))
    return F.when(F.size(ids) > 0, matched).otherwise(F.array().cast("array<string>"))
