"""Small corpora made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash string, start int, count long"


def words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(count))


def rows(texts):
    """Document rows with extra columns whose names the operators might use themselves."""
    return [(i, t, "en", f"s{i % 3}" if i is not None and i % 7 else None, None if t is None else len(t), "h", i, None)
            for i, t in texts]


def odd_texts():
    """NULL, empty and very long texts, ties, copies, a NULL id and repeated rows."""
    passage = words(1, 60)
    shared = [(i, f"{words(100 + i, 20)}\n{passage} {words(200 + i, 15 + i)}") for i in range(2, 6)]
    copy = words(2, 80)
    return [(0, None), (1, ""), (10, "  \n\t "), (11, "one"), (12, words(3, 30_000)), *shared,
            (20, copy), (21, copy), (22, copy.replace(copy.split()[40], "other")), (None, words(4, 50)), (None, None),
            (30, words(5, 40)), (30, words(5, 40)), (31, "the same " * 60), (32, words(6, 34)), (33, words(6, 35) + " é ß")]


def documents(spark, texts=None):
    return spark.createDataFrame(rows(odd_texts() if texts is None else texts), SCHEMA)
