"""A small synthetic test corpus containing duplicates and edge cases."""

import random
import re
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.tables import SCHEMAS
from tests.support import make_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ne", "tu", "sa", "ri", "po"],
    "bb": ["sch", "ung", "ver", "eit", "ö", "ach", "ge", "zü"],
    "cc": ["ра", "то", "ни", "ве", "ку", "ло", "ся", "жи"],
}

# Column names the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = [
    *(
        "size",
        "hash",
        "key",
        "digest",
        "start",
        "length",
        "part",
        "group",
        "node",
        "parent",
    ),
    *(
        "score",
        "rank",
        "row",
        "others",
        "copies",
        "candidates",
        "in_target",
        "position",
        "n_words",
    ),
]

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "two  words",
    "Two\nwords ",
    "Émile ÉMILE   a b \x1c\x85 naïve 語 😀",
    "émile ÉMILE   a b \x1c\x85 naïve 語 😀",
    "nul\0 nul \0 nul\0\0 " + "\0" * 120,
    "12 345 -- ?!",
    "x" * 3000,
    "ab " * 700,
]


def split_ascii_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").encode().lower().decode()


def random_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    """Generate ``n_words`` random words in a synthetic language."""
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)) for _ in range(n_words)
    )
    return " ".join(map("".join, syllables))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with synthetic ones."""
    words = text.split(" ")
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = random_text(rng, 1)
    return " ".join(words)


def benchmark_items() -> list[tuple[int | None, str | None]]:
    """Return benchmark rows covering long, short, empty and duplicate items."""
    rng = random.Random(5)
    long = [(item_id, random_text(rng, 30)) for item_id in (2, 10, 100)]
    short = [(3, "Kalo-quux, ZED!"), (4, "ab ab")]
    return [*long, long[0], (11, long[1][1]), *short, (5, None), (6, " ... ")]


def documents() -> list[tuple]:
    """Return rows for the ``documents`` table, with unsorted IDs."""
    rng = random.Random(1)
    texts = [
        (random_text(rng, rng.randint(1, 150), lang), lang)
        for lang in [*SYLLABLES] * 30
    ]
    passage = random_text(rng, 60)
    base = random_text(rng, 200)
    items = [text for _, text in benchmark_items()]
    overlapping_texts = [
        *[base] * 3,
        base.upper(),
        base.replace(" ", "\n "),
        *[
            replace_random_words(rng, base, n_edits)
            for n_edits in (1, 2, 4, 5, 6, 8, 30)
        ],
        *[f"{random_text(rng, 40)} {passage} {random_text(rng, 40)}" for _ in range(5)],
        " ".join(passage.split()[:34]),
        " ".join(passage.split()[:35]),
        (random_text(rng, 45) + " ") * 2,
        f"{random_text(rng, 20)} {items[0].upper()}, {items[1]} {items[2][:150]} kalo quux zed",
        " ".join(items[0].split()[:12]),
        f"{random_text(rng, 30_000)} {items[2]} {passage}",
    ]
    texts += [(text, "aa") for text in overlapping_texts] + [
        (text, None) for text in EDGE_CASE_TEXTS
    ]
    ids = [-(1 << 62), 1 << 62, *rng.sample(range(-50, 500), len(texts) - 2)]
    sources = ["web", "web", "web", "Books", "ärchive", "code", None]
    return [
        (doc_id, text, lang, rng.choice(sources), None if text is None else len(text))
        for doc_id, (text, lang) in zip(ids, texts, strict=True)
    ]


def make_documents_df(
    spark: SparkSession, rows: list[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text, ...)`` rows, adding conflicting columns."""
    padded = [(*row, None, None, None)[:5] for row in rows]
    docs = make_df(spark, SCHEMAS["documents"], padded).repartition(partitions)
    return docs.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMNS})


def write_tables(spark: SparkSession, folder: Path, **tables: list[tuple]) -> str:
    """Write every text table as Parquet; tables with no rows provided are written empty."""
    for name, schema in SCHEMAS.items():
        make_df(spark, schema, tables.get(name, [])).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)
