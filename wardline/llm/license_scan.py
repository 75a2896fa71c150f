"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors, computed as a join on terms.
Only built-in functions are used, and the texts are read once and never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    get,
    greatest,
    isnull,
    lit,
    log,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
)

from wardline.functions.columns import is_true, let
from wardline.llm.license_templates import PROPRIETARY, TEMPLATES, Template
from wardline.llm.spans import nested_literal, sanitized_text
from wardline.sources.scratch import SaveFn, interim_tables, materialize

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)^(?:(?:un)?licen[cs]e|copying)(?:[-_][\w.-]*+|\.lesser)?(?:\.(?:md|rst|txt))?$(?<!\.py|\.js|\.go)"
# Nearly every line of a licence notice contains one of these keywords.
_LICENSE_KEYWORDS = (
    "licen",
    "copyright",
    "rights reserved",
    "public domain",
    "permission",
    "distribut",
    "warrant",
    "cc by",
    "gpl",
)
_MAX_LINE_GAP = 3


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_cosine: float = 0.55,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``cosine``, ``declared_in`` and ``inherited`` for each input row.

    The full ``text`` is searched for notices by line and by block, and licence files are also matched
    as a whole. The highest cosine similarity is selected, with ties broken by licence name, but any grant takes
    precedence over a bare "all rights reserved". A licence file that matches no template is ``NOASSERTION``,
    which is inherited like any other licence. Paths should start with the repository name.

    The licence is null if a file has no notice and no licence file to inherit from. Null or empty texts have no
    notice, null paths inherit nothing, and duplicate rows are preserved.
    """
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = is_true(
        try_element_at(path_parts, lit(-1)).rlike(_LICENSE_FILE_PATTERN)
    )
    with interim_tables(files.sparkSession) as save:
        scanned_df = save(
            files.select(
                "doc_id",
                "path",
                xxhash64("doc_id", "path", "text").alias("file"),
                F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias(
                    "directory"
                ),
                is_license_file.alias("declares"),
                let(
                    sanitized_text(), lambda text: _passages(text, is_license_file)
                ).alias("passages"),
            )
        )
        detected_df = _detect_file_licenses(
            scanned_df.select("file", explode("passages").alias("passage")),
            templates,
            min_cosine,
            save,
        )
        license_col = coalesce("license", when(col("declares"), UNRECOGNISED))
        labelled_df = save(
            scanned_df.drop("passages")
            .join(detected_df, "file", "left")
            .withColumn("license", license_col)
        )

        direct_license = when(
            col("license").isNotNull(),
            struct("license", "cosine", col("path").alias("declared_in")),
        )
        is_inherited = direct_license.isNull() & col("above").isNotNull()
        resolved_df = labelled_df.join(
            _nearest_declarations(labelled_df, save), "directory", "left"
        ).select(
            "doc_id",
            "path",
            coalesce(direct_license, "above").alias("found"),
            is_inherited.alias("inherited"),
        )
        return materialize(resolved_df.select("doc_id", "path", "found.*", "inherited"))


def match_templates(
    passages: DataFrame, templates: Sequence[Template], save: SaveFn
) -> DataFrame:
    """Compute the ``cosine`` similarity of each distinct ``passage`` (hashed as ``key``) to each template sharing a term.

    Terms are word unigrams and bigrams. IDF is computed over the templates, since that is what distinguishes
    licences. Out-of-vocabulary terms get the same IDF as terms in every template. Only the templates are broadcast.
    """
    templates_col = nested_literal(
        [{"license": name, "passage": text} for name, text in templates],
        "array<struct<license: string, passage: string>>",
    )
    templates_df = passages.sparkSession.range(1, numPartitions=1).select(
        posexplode(templates_col).alias("template", "row")
    )
    templates_df = _term_frequencies(
        templates_df.select("template", "row.*"), "template", "license"
    )
    idf_df = templates_df.groupBy("term").agg(
        (1 + log((1 + len(templates)) / (1 + count("*")))).alias("idf")
    )
    weighted_df = templates_df.join(broadcast(idf_df), "term").withColumn(
        "weight", col("tf") * col("idf")
    )
    postings_df = weighted_df.join(
        broadcast(_l2_norms(weighted_df, "template")), "template"
    )
    postings_df = save(
        postings_df.select(
            "term",
            "idf",
            "template",
            "license",
            (col("weight") / col("norm")).alias("unit"),
        )
    )

    terms_df = _term_frequencies(
        passages.select("passage").distinct().withColumn("key", xxhash64("passage")),
        "key",
    )
    vectors_df = terms_df.join(
        broadcast(postings_df.select("term", "idf").distinct()), "term", "left"
    )
    vectors_df = save(
        vectors_df.select(
            "key", "term", (col("tf") * coalesce("idf", lit(1.0))).alias("weight")
        )
    )
    dot_products_df = vectors_df.join(broadcast(postings_df), "term").groupBy(
        "key", "template", "license"
    )
    dot_products_df = dot_products_df.agg(
        F.sum(col("weight") * col("unit")).alias("product")
    ).join(_l2_norms(vectors_df, "key"), "key")
    return dot_products_df.select(
        "key", "license", F.round(col("product") / col("norm"), 9).alias("cosine")
    )


def _passages(text: Column, is_license_file: Column) -> Column:
    """Extract lines with a licence keyword, blocks of such lines including short gaps, and a licence file's full text."""

    def has_license_keyword(lowercase_text: Column) -> Column:
        return exists(lit(list(_LICENSE_KEYWORDS)), lowercase_text.contains)

    def extract_lines_and_blocks(lines: Column, keyword_mask: Column) -> Column:
        def mask_line_outside_block(line: Column, index: Column) -> Column:
            def has_nearby_keyword(direction: int) -> Column:
                return exists(
                    sequence(index, index + direction * _MAX_LINE_GAP),
                    lambda other_index: is_true(get(keyword_mask, other_index)),
                )

            return when(has_nearby_keyword(-1) & has_nearby_keyword(1), line).otherwise(
                "\n"
            )

        blocks = transform(
            split(array_join(transform(lines, mask_line_outside_block), " "), "\n"),
            lambda block: trim(block),
        )
        return concat(
            F.filter(lines, lambda _, index: keyword_mask[index]),
            array_remove(blocks, ""),
        )

    def extract_passages(lowercase_text: Column) -> Column:
        notices = let(
            split(lowercase_text, r"\R"),
            lambda lines: let(
                transform(lines, has_license_keyword),
                lambda keyword_mask: extract_lines_and_blocks(lines, keyword_mask),
            ),
        )
        notices = when(has_license_keyword(lowercase_text), notices).otherwise(array())
        return array_distinct(
            array_compact(array_append(notices, when(is_license_file, lowercase_text)))
        )

    return let(lower(text), extract_passages)


def _term_frequencies(df: DataFrame, *key_cols: str) -> DataFrame:
    normalized_text = regexp_replace(
        replace(lower("passage"), lit("licence"), lit("license")),
        r"(?<=[0-9])\.0\b",
        "",
    )

    def append_bigrams(words: Column) -> Column:
        return concat(
            words,
            array_compact(
                transform(
                    words,
                    lambda word, index: concat(word, lit(" "), get(words, index + 1)),
                )
            ),
        )

    terms = let(
        regexp_extract_all(normalized_text, lit(r"\p{L}++|[0-9]++(?:\.[0-9]++)?"), 0),
        append_bigrams,
    )
    return (
        df.select(*key_cols, explode(terms).alias("term"))
        .groupBy(*key_cols, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _l2_norms(vectors: DataFrame, key_col: str) -> DataFrame:
    return vectors.groupBy(key_col).agg(sqrt(F.sum(col("weight") ** 2)).alias("norm"))


def _best_match(*columns: str | Column) -> Column:
    """Build an aggregate that prefers a recognised grant, then the highest cosine similarity."""
    return min_by(
        struct(*columns),
        struct(
            isnull("cosine"), col("license") == PROPRIETARY, -col("cosine"), *columns
        ),
    )


def _detect_file_licenses(
    passages: DataFrame, templates: Sequence[Template], min_cosine: float, save: SaveFn
) -> DataFrame:
    best_match = _best_match("license", "cosine").alias("best")
    matches_df = match_templates(passages, templates, save).filter(
        col("cosine") >= min_cosine
    )
    matches_df = save(matches_df.groupBy("key").agg(best_match).select("key", "best.*"))
    file_matches_df = passages.select("file", xxhash64("passage").alias("key")).join(
        matches_df, "key"
    )
    return save(
        file_matches_df.groupBy("file").agg(best_match).select("file", "best.*")
    )


def _nearest_declarations(labelled_files: DataFrame, save: SaveFn) -> DataFrame:
    """Resolve each directory's licence from the nearest licence file at or above it. Joins directories, not files."""
    declarations_df = labelled_files.filter("declares").groupBy(
        col("directory").alias("ancestor")
    )
    declarations_df = save(
        declarations_df.agg(
            _best_match("license", "cosine", col("path").alias("declared_in")).alias(
                "above"
            )
        )
    )
    ancestors = transform(
        sequence(lit(0), size("directory")),
        lambda depth: F.slice("directory", 1, depth),
    )
    ancestors_df = (
        labelled_files.select("directory")
        .dropna()
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    return save(
        ancestors_df.join(declarations_df, "ancestor")
        .groupBy("directory")
        .agg(max_by("above", size("ancestor")).alias("above"))
    )
