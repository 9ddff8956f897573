"""Small made-up tables for the text operators, with the rows that tend to break them."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, row string, n long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {k: k + 32 for k in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def prose(seed, n, vocabulary=400):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ten", "or", "as", "ü"]) for _ in range(1 + rng.randrange(vocabulary) % 4))
                    for _ in range(n))


def documents(spark, texts):
    """A documents table with extra columns whose names the operators use themselves."""
    rows = [(k, t, "en" if t else None, None, None, 7, "x", 9) for k, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "One", "one two", "é", "1 2 3", "a" * 5000, "lo " * 30000, "\u0000   x"]
