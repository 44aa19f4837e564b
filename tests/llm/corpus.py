"""Helpers for building small test corpora. All text, including insults and low-quality samples, is synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession

from txrisk.sources.tables import create_local_dataframe

SYLLABLES = {
    "en": "th ing wh ea ly er sh ou".split(),
    "de": "sch ung ei keit ch ber tz ü".split(),
    "fr": "eau é oi ment que è ai ille".split(),
    "es": "ción ñ ado rr mente ue os í".split(),
    "xx": "ка ло ми ру ше да".split(),
}
INSULTS = ("blockheadz", "vilemuppet", "numbskullo", "gormlessix", "dunderpate")


def generate_text(rng: Random, n_words: int, language: str = "en") -> str:
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + rng.choice([""] * 12 + [",", ".", ".\n"]) for word in words)


def edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, non-alphabetic, duplicate, unusual Unicode and very long texts.

    The last text is longer than the slice a task processes at a time.
    """
    typical_text = generate_text(Random(0), 60)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "12 + 34 = 46!",
        "one",
        typical_text,
        typical_text,
        "\x00 nul\x1cl   İstanbul ΟΔΟΣ é 漢字 🙂 next",
        "x" * 30_000,
        generate_text(Random(1), 3_000) + " " * 4_200_000 + "the end",
    ]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return create_local_dataframe(
        spark, list(enumerate(texts)), "doc_id bigint, text string"
    ).coalesce(2)


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.drop("text").collect(), key=lambda row: row[0])
