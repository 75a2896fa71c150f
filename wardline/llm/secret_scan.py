"""Secret scanning: a high-recall regex finds candidates, and a random forest filters out false positives.

Candidate extraction, features and scoring all use built-in expressions, so a scan is a single pass
without a shuffle or a Python worker.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    greatest,
    inline,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    split,
)

from wardline.llm.forest import Forest, fit_forest
from wardline.llm.sampling import hashed_sample
from wardline.llm.spans import keyword_pattern, find_spans, sanitized_text
from wardline.sources.scratch import interim_tables

_ASSIGNED_VALUE_PATTERN = (
    r"""(?<=[:= "'])(?<=\w["']? ?[:=] ?["']?)(?!//)[^\s"',;=]{6,}+=*+"""
)
_LONG_TOKEN_PATTERN = r"(?<![\w+/-])(?![A-Za-z][a-z]*+(?![\w+/-]))[\w+/-]{16,}+(?:\.[\w-]{16,}+)*+(?:={1,2}+(?![\w\"']))?"
_PRIVATE_KEY_PATTERN = "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
CANDIDATE_PATTERN = (
    f"{_PRIVATE_KEY_PATTERN}|{_ASSIGNED_VALUE_PATTERN}|{_LONG_TOKEN_PATTERN}"
)

# Key prefixes of widely used services.
_KEY_PREFIX_PATTERN = "^(?:AKIA|ASIA|AIza|eyJ|gh[oprsu]_|github_pat_|glpat-|[rs]k_live_|sk-|xox[abprs]-|-----BEGIN)"
# Common words in identifiers and placeholders, sorted longest first so they match before their substrings.
_DICTIONARY = sorted(
    """
    access account admin and api application auth base build cache change class client config connection content
    context controller create data database default delete dummy enabled env environment error example factory false
    field file for from get handler here index input insert interface item key list local manager message model name
    none not null number object option output password path placeholder private process provider public read replace
    request required resource response result sample secret server service session set settings string table test
    text the this time token true type update user util value version with write your
    """.split(),
    key=len,
    reverse=True,
)
_SECRET_WORDS = keyword_pattern(
    "apikey auth authorization bearer credential credentials key passwd password pwd secret token"
)
_DIGEST_WORDS = keyword_pattern(
    "checksum commit digest etag hash id integrity md5 revision sha sha1 sha256 trace uuid version"
)
_EXAMPLE_WORDS = keyword_pattern("dummy example fake mock placeholder sample")
_EXAMPLE_PATHS = keyword_pattern(
    "doc docs example examples fixture fixtures lock mock sample samples test tests"
)
_SETTINGS_PATHS = keyword_pattern(
    "conf config credentials deploy env ini properties secrets settings toml yaml yml"
)


def find_candidates(files: DataFrame) -> DataFrame:
    """Return one row per assigned value, long token or private key in ``text``.

    Each row has ``start``, ``end``, ``value``, ``before`` and ``after``, plus the file's other columns.
    Once manually labelled with ``is_secret``, the rows serve as training data for ``fit_secret_forest``.
    """
    base_df = files.drop("start", "end", "value", "before", "after")
    return base_df.select(
        "*", inline(find_spans(sanitized_text(), CANDIDATE_PATTERN))
    ).drop("text")


def fit_secret_forest(
    findings: DataFrame,
    max_examples: int = 20_000,
    num_trees: int = 30,
    max_depth: int = 9,
) -> Forest:
    """Train a random forest to predict ``is_secret`` from ``value``, ``path``, ``before`` and ``after``.

    Training uses a hash-based sample of at most ``max_examples`` findings. Unlabelled findings are ignored,
    and other nulls are treated as empty strings. With no training data, the forest accepts every candidate.
    """
    labelled = findings.filter("is_secret IS NOT NULL").select(
        "value", "path", "before", "after", "is_secret"
    )
    with interim_tables(findings.sparkSession) as materialize:
        sample = hashed_sample(materialize(labelled), labelled.columns, max_examples)
        examples = sample.select(
            _feature_array().alias("features"),
            col("is_secret").cast("double").alias("label"),
        )
        return fit_forest(materialize(examples), num_trees, max_depth)


def scan_secrets(files: DataFrame, forest: Forest, threshold: float = 0.5) -> DataFrame:
    """Scan the full text of each file and return every candidate with its ``score`` and ``is_secret`` flag.

    ``files`` must have ``doc_id``, ``path`` and ``text``. Findings contain ``start`` and ``end`` offsets in
    code points and the value's ``sha256``, never the value itself. Null and empty texts have no candidates,
    a null path is treated as empty, the threshold is inclusive, and duplicate rows produce duplicate findings.
    """
    scored = find_candidates(files.select("doc_id", "path", "text")).withColumn(
        "score", forest.chance(_feature_array())
    )
    is_secret = (col("score") >= threshold).alias("is_secret")
    return scored.select(
        "doc_id",
        "path",
        "start",
        "end",
        sha2("value", 256).alias("sha256"),
        "score",
        is_secret,
    )


def candidate_features() -> dict[str, Column]:
    """Return a candidate's features by name: length, character transitions, dictionary coverage, path and context."""
    value, path, before, after = (
        coalesce(name, lit("")) for name in ("value", "path", "before", "after")
    )
    length = greatest(F.length(value), lit(1))
    # The last two words before the candidate on the same line, split at camelCase boundaries.
    preceding_words = regexp_replace(
        regexp_extract(before, r"(?:\w+[^\w\n]+)?\w*[^\w\n]*\z", 0),
        "([a-z])([A-Z])",
        "$1 $2",
    )

    def match_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def unmatched_fraction(pattern: str) -> Column:
        return F.length(regexp_replace(lower(value), pattern, "")) / length

    return {
        "length": length,
        "distinct_characters": size(array_distinct(split(value, ""))),
        "digits": match_rate("[0-9]"),
        "capitals": match_rate("[A-Z]"),
        "symbols": match_rate(r"[^\p{L}0-9]"),
        "vowels": match_rate("(?i)[aeiou]"),
        "not_hexadecimal": unmatched_fraction("[0-9a-f]"),
        "not_ascii": match_rate(r"\P{ASCII}"),
        "case_transitions": match_rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "digit_transitions": match_rate("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "consonant_transitions": match_rate(
            "(?i)[b-df-hj-np-tv-z](?=[b-df-hj-np-tv-z])"
        ),
        "repeats": match_rate(r"(.)(?=\1)"),
        "dictionary_coverage": 1 - unmatched_fraction("|".join(_DICTIONARY)),
        "key_prefix": value.rlike(_KEY_PREFIX_PATTERN),
        "example_path": path.rlike(_EXAMPLE_PATHS),
        "settings_path": path.rlike(_SETTINGS_PATHS),
        "assigned": before.rlike(r"""[:=] ?["']?\z"""),
        "quoted": after.rlike("""^["']"""),
        "after_secret_word": preceding_words.rlike(_SECRET_WORDS),
        "after_digest_word": preceding_words.rlike(_DIGEST_WORDS),
        "near_example_word": concat_ws(" ", before, after).rlike(_EXAMPLE_WORDS),
    }


def _feature_array() -> Column:
    return array(*(feature.cast("double") for feature in candidate_features().values()))
