"""Small tables and plain Python counterparts for the corpus tests."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, *texts):
    """Texts as rows of the documents table, with ids from 0 and sources a and b in turn."""
    return spark.createDataFrame([(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)], DOCUMENT)


def prose(rng, count, words=400):
    """``count`` invented words of a small vocabulary."""
    return " ".join(f"w{rng.randrange(words)}" for _ in range(count))
