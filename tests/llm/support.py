"""Schemas, synthetic text generators and reference implementations for the corpus tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

TEXT_SCHEMA = "doc_id bigint, text string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"

# Fictional words that stand in for toxic terms in the tests.
TOXIC_WORDS = ("grobnik", "snarfel", "blurgh", "vexwit")


def make_text(seed: int, num_words: int = 60, per_line: int = 1000) -> str:
    """Generate synthetic text with a Zipf-like word distribution."""
    word_ids = random.Random(seed).choices(
        range(1, 3000), [1 / rank for rank in range(1, 3000)], k=num_words
    )
    return "".join(
        f"w{word_id}" + (" " if i % per_line else "\n")
        for i, word_id in enumerate(word_ids, 1)
    ).strip()


def make_toxic_text(seed: int, num_words: int = 60) -> str:
    return " ".join(
        [make_text(seed, num_words), *random.Random(seed).sample(TOXIC_WORDS, 2)]
    )


def by_id(rows: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, asserting that the keys are unique."""
    collected = rows.collect()
    assert len({row[0] for row in collected}) == len(collected)
    return {row[0]: row for row in collected}


def count_shuffles(rows: DataFrame) -> int:
    return len(
        re.findall(
            r"\bExchange\b", rows._jdf.queryExecution().executedPlan().toString()
        )
    )


def with_conflicting_columns(rows: DataFrame, *column_names: str) -> DataFrame:
    return rows.selectExpr("*", *(f"'clash' AS `{name}`" for name in column_names))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
