"""Fixtures for a synthetic labelled corpus and the models trained on it."""

from random import Random

import pytest

from tests.llm.corpus import INSULTS, SYLLABLES, generate_text
from txrisk.llm.language import fit_language_model
from txrisk.llm.quality import fit_quality_model
from txrisk.llm.queries import load_production_vocabulary
from txrisk.llm.toxicity import fit_toxicity_model
from txrisk.sources.tables import create_local_dataframe


@pytest.fixture(scope="session")
def labelled(spark):
    """Generate a five-language corpus: 20% low quality and, independently, 25% toxic. IDs >= 450 are held out."""
    rng, rows = Random(7), []
    for doc_id in range(600):
        language = rng.choice(list(SYLLABLES))
        is_high_quality = rng.random() < 0.8
        is_toxic = rng.random() < 0.25
        words = generate_text(rng, rng.randint(30, 200), language).split(" ")
        if not is_high_quality:
            words = rng.choice([[f"{word}$$$" for word in words], words[:8] * 12])
        for _ in range(is_toxic * rng.randint(2, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append(
            (doc_id, " ".join(words), language, int(is_high_quality), int(is_toxic))
        )
    return create_local_dataframe(
        spark, rows, "doc_id bigint, text string, lang string, quality int, toxic int"
    ).coalesce(2)


@pytest.fixture(scope="session")
def held_out(labelled):
    return labelled.filter("doc_id >= 450")


@pytest.fixture(scope="session")
def language_model(labelled):
    return fit_language_model(labelled.filter("doc_id < 450"))


@pytest.fixture(scope="session")
def quality_model(labelled):
    return fit_quality_model(labelled, labelled.filter("doc_id < 450"))


@pytest.fixture(scope="session")
def toxicity_model(labelled):
    return fit_toxicity_model(labelled, labelled.filter("doc_id < 450"))


@pytest.fixture(scope="session")
def vocabulary():
    return load_production_vocabulary()
