import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string"
#: Made-up vocabulary for the tests.
WORDS = "the a of river stone bright walks under over quickly green lamp ship märz été 東京 x42 end. stop, (so)".split()


@pytest.fixture(scope="session")
def texts():
    """Texts invented for the tests: empty, null, repeated, very long and otherwise odd ones."""
    rnd = random.Random(4)
    made = [" ".join(rnd.choice(WORDS) for _ in range(rnd.choice((3, 30, 120)))) for _ in range(60)]
    return [*made, None, "", " ", " \n\t ", made[0], made[0].replace(" ", "  "), f" {made[1]}", made[0], "one", "one two",
            "a b c a b c a b c", "x\ny\nx\n\nx \n", "#" * 50, "aaaa" * 3000, " ".join(made) * 8, "tab\x0bvertical\x1cfile", "\x00"]


@pytest.fixture(scope="session")
def rows(texts):
    """Documents with columns whose names clash with the operators' own, a repeated row and null fields."""
    made = [(i, t, None if i % 7 == 0 else "en", (None, "s1", "s2", "s3", "s3")[i % 5], None, "size", "kept")
            for i, t in enumerate(texts)]
    return [*made, made[3], (None, made[4][1], None, None, None, None, None)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
