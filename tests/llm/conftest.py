import pytest

# Made-up texts: plain ones, copies, near copies, shared passages and odd cases.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up words in an order that follows from the seed."""
    import random
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeiou") + r.choice("bcdfglmnprst") for _ in range(r.randint(1, 4)))
                    for _ in range(words))


def odd_texts() -> list[str | None]:
    base, passage = prose(1, 300), prose(2, 60)
    edited = base.split(" ")
    edited[150] = "Changed"
    return [
        base, prose(3, 200) + " " + passage, None, "", " \n\t ", "one", "one two", base, " ".join(edited),
        passage + "\n" + prose(4, 120), prose(5, 5000), "x" * 3000, "ab " * 700, "Ünïcödé 語 😀 " * 30,
        "line one is here\nline one is here\n\n  \nlast", passage, base.upper(), "a\x00b\x1cc  d e ",
        prose(6, 49), "### $$$ " * 40, "<|endoftext|> and <|startoftext|>",
    ]


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return odd_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    # Ids are out of order and far apart.
    rows = [((i * 8) % len(texts) * 1000 + 3, t, "en", None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def by_id(docs) -> dict[int, str | None]:
    return {r["doc_id"]: r["text"] for r in docs.collect()}


@pytest.fixture()
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
