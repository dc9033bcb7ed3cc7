import plain
import pytest


@pytest.fixture(scope="session")
def made_up() -> list[tuple]:
    return plain.corpus(1)


@pytest.fixture(scope="session")
def docs(spark, made_up):
    return spark.createDataFrame(made_up, "doc_id long, text string").repartition(3)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Repeated rows and ids, a missing id, null values, and columns named like results."""
    long = "a line that is long enough to count as one"
    rows = [(1, f"{long}\nalpha beta", "a"), (1, f"{long}\nalpha beta", "a"), (1, "another text under the same id", None),
            (None, f"{long}\nno id", "b"), (None, None, None), (2, None, "a"), (3, "", "b"), (4, f"{long}\n{long}", None)]
    names = ("kept", "n_words", "n_lines", "size", "taken", "spans", "leaks", "component_id", "score", "target", "words", "key", "id")
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    from pyspark.sql import functions as F

    return df.withColumns({name: F.lit("x") for name in names})
