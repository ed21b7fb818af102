import pytest

SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, node string, key string, "
          "size int, items string, fingerprint string, id string, score string")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts: null, empty, blank, repeated, very long, and columns named like the operators' own."""
    said = "One two three four five six seven eight nine ten, eleven twelve thirteen fourteen."
    texts = [None, "", " \t\n", said, said, said.upper() + " fifteen", "été — 日本語 😀", "x", "a b", "a  b \n c",
             " ".join(f"w{i % 911}" for i in range(30_000)), "a b c " * 40, f"Before. {said} After.", "<|endoftext|> [INST]"]
    rows = [(i, t, "en" if i % 3 else None, "s", None, "n", "k", 1, "i", "f", "d", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
