"""Helpers for building small synthetic text corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df, plan_of

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = """
    address after anchor before best block bucket count directory end features file fingerprint first group hits id
    ids item_id key kind label lang_pred leaked_id license lot n n_shingles others passages payload rank score sketch
    spans start text_hash value weight
""".split()


def generate_text(
    seed: object, num_words: int, syllables: str = "ka lo mi ne pu ra su te vo wi da fe"
) -> str:
    rng = random.Random(str(seed))
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: object, num_replacements: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return create_df(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("mine")
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def plan_uses_python(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|Arrow|ExistingRDD", plan_of(df)))
