"""Made-up texts for the corpus operators."""

from __future__ import annotations

import random

WORDS = {
    "en": "the river runs past old mills where people wash wool and trade bread for salt before winter".split(),
    "fr": "la rivière passe près des vieux moulins où les gens lavent la laine avant l'hiver très froid".split(),
    "de": "der fluss fließt an alten mühlen vorbei wo die leute wolle waschen und brot für salz tauschen".split(),
}


def prose(seed: object, n: int = 120, lang: str = "en", distinct: bool = False) -> str:
    """Random sentences of n words; distinct gives words that no other text has."""
    pick = random.Random(str(seed))
    words = [pick.choice(WORDS[lang]) + (str(pick.randrange(10**6)) if distinct else "") for _ in range(n)]
    for i in range(0, n, 12):
        words[i] = words[i].capitalize()
        words[min(n - 1, i + 11)] += "."
    return " ".join(words)


def table(spark, texts):
    """Documents from texts, or from (doc_id, text) pairs, with a column named as operators name their own."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        [(i, t, "en", "web", "kept") for i, t in rows],
        "doc_id long, text string, lang string, source string, node string",
    )
