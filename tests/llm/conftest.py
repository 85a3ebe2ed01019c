import random

import pytest

from journey_attribution.session import send_package

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(autouse=True)
def package_on_workers(spark):
    send_package(spark)


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts, or from (doc_id, text) pairs."""
    def build(texts, schema=SCHEMA):
        pairs = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "made", len(t or "")) for i, t in pairs], schema)

    return build


@pytest.fixture
def prose():
    """Builds made-up sentences; the same seed gives the same words."""
    def build(words, seed):
        rng = random.Random(seed)
        parts = ["ba", "ko", "ri", "tel", "mun", "sa", "ve", "dor", "pi", "lux"]
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))

    return build
