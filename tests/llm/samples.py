"""Small documents made up for the tests, with the odd rows that every operator must accept."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, bucket int, `__at` int"


def words(seed, n, letters="abcdefghijklmnopqrstuvwxyz"):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(n)]


def rows(texts, sources=("a", "b", None)):
    """Document rows with ids from 1, and extra columns whose names the operators use themselves."""
    return [
        (i, t, "en", sources[i % len(sources)], None if t is None else len(t), "x", 7, 8) for i, t in enumerate(texts, 1)
    ]


def odd_texts():
    base = " ".join(words(1, 60))
    return [
        base, base, None, "", "   \n\t", "one", "one two", base.upper(), base + " more", "12 34 !?", "日本語 текст",
        " ".join(words(2, 3000)), "\n".join([base] * 3), None, "",
    ]


def frame(spark, texts, **kwargs):
    return spark.createDataFrame(rows(texts, **kwargs), SCHEMA)
