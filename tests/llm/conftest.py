import pytest

# Odd texts made up for the tests: empty, blank, null, repeated, one long word, other scripts and white space.
ODD = [(1, ""), (2, None), (3, " \n\t "), (4, "x" * 5000), (5, "one two three"), (5, "one two three"), (None, "no key"),
       (7, "Ünï çödé 日本 語　x y"), (8, "a <|endoftext|> b"), (9, "\n\nlead and tail  \n")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(k, t, "en", i) for i, (k, t) in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, part long").coalesce(2)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, score double")


@pytest.fixture(scope="session")
def passages(spark):
    """Random words with shared passages, exact and near copies; made up for the tests."""
    import random
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 6)))
    shared = [" ".join(word() for _ in range(45)) for _ in range(4)]
    rows = []
    for i in range(120):
        body = [word() for _ in range(rng.randint(0, 150))]
        if i % 3 == 0:
            body.insert(len(body) // 2, rng.choice(shared))
        rows.append([i, " ".join(body)])
    for i in range(120, 150):
        words = rows[i % 7 + 20][1].split()
        if i % 2 and len(words) > 80:
            words[len(words) // 3] = "changed"
        rows.append([i, " ".join(words)])
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
