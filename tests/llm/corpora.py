"""Small test corpora and helpers. All texts are synthetic."""

import random
from contextlib import contextmanager

from pyspark.sql.functions import lit

from windlake.llm.frames import BROADCAST_LIMIT_SETTING
from windlake.sources.scratch import create_literal_df

LONG_TEXT = " ".join(f"wort{'abcdefghij'[n % 10]}{'xyz'[n % 3]}" for n in range(40_000))

# Null, empty, blank and very long texts, one very long word, and null and duplicate ids.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, LONG_TEXT),
    (9005, "ü" * 50_000),
    (9006, "the same row twice"),
    (9006, "the same row twice"),
    (9006, "another text under that id"),
    (None, "a text without an id"),
    (None, None),
    (-7, "😀 naïve CAFÉ 数据"),
]

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    "digest count stays row key size cut epochs target taken spans text_ p guess scan kinds shard "
    "fingerprint first passage hash view truths turn group copy dotted.name"
).split()


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a three-partition DataFrame with extra columns that collide with internal names."""
    df = create_literal_df(spark, rows, schema).coalesce(3)
    return df.select("*", *(lit("extra").alias(name) for name in INTERNAL_COLUMN_NAMES))


def random_text(
    rng: random.Random, n_words: int, syllables="ta ri mo ne su ka lo vi pe du"
) -> str:
    """Generate `n_words` words of two or three random syllables each."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def assert_no_python_udfs(df) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [keyword for keyword in ("Python", "Pandas", "Arrow") if keyword in plan]


@contextmanager
def without_broadcasts(spark):
    """Temporarily set the broadcast thresholds so that no lookup table is broadcast."""
    settings = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)
