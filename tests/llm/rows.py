"""Small made-up documents with the odd cases every text operator must handle."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, word string, n long, label string"


def made_up_documents(spark, extra=()):
    """Copies, near copies, white space variants, NULL and empty texts, one very long text, clashing columns.

    The texts are random syllables made up for the tests.
    """
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices(["ka", "lo", "Mi", "ßu", "te", "é"], k=rng.randint(1, 4))) for _ in range(400)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 8, 30, 120, 300]))) for _ in range(40)]
    for base in texts[:12]:
        words = base.split(" ")
        for changes in (0, 1, 2, 6):
            copy = list(words)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    texts += [texts[0].replace(" ", "\n \t"), texts[1] + "  ", None, "", " \n", None, "one", "One", "one two three", "12 !? 7",
              " ".join(rng.choices(vocabulary, k=30_000)), *extra]
    rows = [(i * 3, t, ["en", "de", None][i % 3], ["web", "web", "book", None][i % 4], "x", i, None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA), [(r[0], r[1]) for r in rows]


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def repeated_rows(spark):
    """Rows that repeat each other, and rows without an id."""
    rows = [(1, "a b c d e f g", "en", "web", "x", 1, None)] * 3 + [(None, "a b c d e f g", None, None, None, None, None)] * 2
    return spark.createDataFrame(rows, SCHEMA)
