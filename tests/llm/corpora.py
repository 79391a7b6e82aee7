"""Small synthetic corpora for tests."""

import random
from itertools import accumulate

import pyarrow as pa

# Rows that every operator must handle: null and duplicate ids, null, empty and blank texts, every
# kind of whitespace, control and multi-byte characters, a duplicate row and a very long word.
EDGE_CASE_ROWS = [
    (None, "a row without an id"),
    (None, None),
    (-1, None),
    (-2, ""),
    (-3, " \t\n\x0b\x0c\r"),
    (-4, "one"),
    (-5, "Één twee \x00 İß 😀 東京\x1cx"),
    (-6, "the same row twice"),
    (-6, "the same row twice"),
    (-6, "another text under that id"),
    (-7, "w" * 70_000),
]


class Prose:
    """Generate random text in a synthetic language with Zipf-like word frequencies."""

    def __init__(
        self, seed: int = 0, syllables: str = "ba ke ti mo lu ra sen dol pim ur"
    ):
        self.dice = random.Random(seed)
        syllable_list = syllables.split()
        candidates = (
            "".join(self.dice.choices(syllable_list, k=1 + len(str(rank))))
            for rank in range(20_000)
        )
        self._vocabulary = list(dict.fromkeys(candidates))
        self._weights = list(
            accumulate(1 / (3 + rank) for rank in range(len(self._vocabulary)))
        )

    def words(self, count: int) -> list[str]:
        return self.dice.choices(self._vocabulary, cum_weights=self._weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))

    def edited(self, text: str, num_edits: int) -> str:
        """Return the text after `num_edits` random word substitutions, deletions or insertions."""
        words = text.split()
        for _ in range(num_edits):
            i = self.dice.randrange(len(words))
            words[i : i + 1] = self.dice.choice(
                [self.words(1), [], [words[i], *self.words(1)]]
            )
        return " ".join(words)


def table(spark, rows, schema: str = "doc_id long, text string", partitions: int = 3):
    column_names = [field.split()[0] for field in schema.split(", ")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(column_names)}
    return spark.createDataFrame(pa.table(columns), schema).repartition(partitions)


def documents(spark, texts, partitions: int = 3):
    return table(spark, list(enumerate(texts)), partitions=partitions)


def collect_sorted_by_id(df) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)
