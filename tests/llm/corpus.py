"""Small test corpora and pure Python reference implementations of the operators. All text is synthetic."""

from __future__ import annotations

import itertools
import random
import subprocess
import sys
from collections import Counter
from collections.abc import Callable, Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

SYLLABLES = "ba do ki lu mer ost pra qui ren sol tav ul wex yor zé ñu".split()

# Covers null ids and texts, empty and blank texts, a duplicate row, a duplicate id, and unusual characters.
EDGE_CASE_ROWS: list[Document] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "twice the very same row"),
    (9004, "twice the very same row"),
    (9005, "one id"),
    (9005, "for two texts"),
    (None, "a text without an id"),
    (None, None),
    (-7, "nul \x00 byte, 漢字, 🦊 and é İ"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "document original node size place lines spans content digest salt first count prediction row".split()


def create_documents_df(
    spark: SparkSession,
    rows: Sequence[Document],
    add_conflicting_columns: bool = True,
    **extra_columns: list,
) -> DataFrame:
    """Create a documents DataFrame with up to three partitions and extra columns that must not affect the operators."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in [*CONFLICTING_COLUMNS, "a.b"]
            if add_conflicting_columns
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    return max(
        Counter(
            row[-1] for row in df.selectExpr("*", "spark_partition_id()").collect()
        ).values()
    )


def is_serializable_without_package(value: object) -> bool:
    """Return whether the value can be unpickled in a process that cannot import ``trackfence``."""
    unpickle_script = "import pickle, sys; sys.modules['trackfence'] = None; pickle.load(sys.stdin.buffer)"
    return (
        subprocess.run(
            [sys.executable, "-c", unpickle_script],
            input=cloudpickle.dumps(value),
            timeout=60,
        ).returncode
        == 0
    )


def words(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, n_words, syllables))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    edited_words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(edited_words) + 1)
        edited_words[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 1))
    return " ".join(edited_words)


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def brute_force_components(
    nodes: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component by comparing all pairs."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in itertools.combinations(list(components), 2):
        if b not in components[a] and has_edge(a, b):
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def is_similar(a: set, b: set, threshold_percent: int) -> bool:
    return bool(a and b) and 100 * len(a & b) >= threshold_percent * len(a | b)
