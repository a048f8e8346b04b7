"""License detection with Spark built-ins: sparse TF-IDF cosine similarity and path inheritance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    lit,
    ln,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from duewatch.llm.frames import annotate, let, stage
from duewatch.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, Template
from duewatch.llm.stop_words import STOP_WORDS

UNKNOWN_LICENSE = "NOASSERTION"

# A term is a word or a version number.
TERM_PATTERN = r"\d+(?:\.\d+)?|\p{L}+"
LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(licen[sc]e|unlicense|copying)(-\w+)?(\.(txt|md|rst))?\z"
)
BLANK_LINE_PATTERN = r"\n[ \t\r#*/;-]*\n"


def scan_licenses(
    files: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_cosine: float = 0.75,
) -> DataFrame:
    """Add ``license`` and its evidence columns, based on each file's ``path`` and ``text``.

    A header can appear anywhere, so every line and paragraph is compared with the templates.
    License files, such as LICENSE or COPYING, are also compared as a whole. The match with the
    highest cosine similarity of at least ``min_cosine`` is used, but any license grant takes
    precedence over "all rights reserved". A file without a match inherits from the license file in
    the nearest enclosing directory that has one. If that file matches no template, the license is
    NOASSERTION rather than one from a higher directory.

    ``license_origin`` is header, license_file or inherited, ``license_path`` is the file containing
    the evidence, and ``license_cosine`` is its similarity. All four columns are null if nothing is
    found. Ties are broken by license id, then by path, in ascending order.

    A null or empty text matches nothing but can inherit, and a null path belongs to no directory.
    Texts are never truncated. Rows with the same path each keep their own header match.
    """
    is_license_file = coalesce(col("path").rlike(LICENSE_FILE_PATTERN), lit(False))
    content_hash = xxhash64("path", "text")
    texts = files.select(
        content_hash.alias("content"), is_license_file.alias("whole"), "text"
    )
    matches = stage(_find_best_matches(texts, templates, min_cosine))

    def build_match_columns(match: Column) -> dict[str, Column]:
        origin = when(is_license_file, "license_file").when(match.isNotNull(), "header")
        return {
            "license": coalesce(
                match["license"], when(is_license_file, UNKNOWN_LICENSE)
            ),
            "license_origin": origin,
            "license_path": when(origin.isNotNull(), col("path")),
            "license_cosine": match["cosine"],
        }

    def inherit_if_unmatched(nearest: Column) -> dict[str, Column]:
        inherited = {
            name: nearest[name]
            for name in ("license", "license_path", "license_cosine")
        }
        inherited["license_origin"] = when(nearest.isNotNull(), "inherited")
        return {
            name: when(col("license").isNull(), value).otherwise(col(name))
            for name, value in inherited.items()
        }

    license_files = files.filter(is_license_file).select("path", "text")
    nearest_licenses = stage(
        _find_nearest_licenses(
            files, annotate(license_files, content_hash, matches, build_match_columns)
        )
    )
    return annotate(
        annotate(files, content_hash, matches, build_match_columns),
        _directory_segments(),
        nearest_licenses,
        inherit_if_unmatched,
    )


def _extract_terms(text: Column) -> Column:
    normalized = replace(lower(text), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(TERM_PATTERN), 0)


def _idf(n_templates: int, doc_freq: Column) -> Column:
    return 1 + ln((1 + n_templates) / (1 + doc_freq))


def _normalized_tfidf(n_templates: int, *partition_cols: str) -> Column:
    """Return L2-normalized TF-IDF weights, with sublinear TF and smoothed IDF over templates."""
    weight = (1 + ln("count")) * _idf(n_templates, zeroifnull("n_templates"))
    return weight / sqrt(
        F.sum(weight * weight).over(Window.partitionBy(*partition_cols))
    )


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Build TF-IDF vectors with one row per template and term.

    The templates are passed in from the driver, so the result is small enough to broadcast.
    """
    template_array = array(*(lit(list(template)) for template in templates))
    return (
        spark.range(1, numPartitions=1)
        .select(
            posexplode(template_array.cast("array<array<string>>")).alias(
                "template", "pair"
            )
        )
        .select(
            "template",
            col("pair")[0].alias("license"),
            explode(_extract_terms(col("pair")[1])).alias("term"),
        )
        .groupBy("template", "license", "term")
        .count()
        .withColumn("n_templates", count("*").over(Window.partitionBy("term")))
        .withColumn("template_weight", _normalized_tfidf(len(templates), "template"))
        .drop("count")
    )


def _is_informative_term() -> Column:
    """Check that ``term`` is not a stop word, so the German "mit" alone cannot match MIT."""
    return ~col("term").isin(sorted(STOP_WORDS))


def _select_prefilter_terms(vectors: DataFrame, min_cosine: float) -> list[str]:
    """Return the prefilter terms. Every matching passage contains at least one of them.

    The remaining terms of any template carry too little weight to reach ``min_cosine``.
    """
    least_informative_first = Window.partitionBy("template").orderBy(
        _is_informative_term(), "template_weight", "term"
    )
    cumulative_norm = sqrt(
        F.sum(col("template_weight") ** 2).over(least_informative_first)
    )
    prefilter_terms = vectors.withColumn(
        "needed", F.round(cumulative_norm, 6) >= min_cosine
    ).filter("needed")
    return sorted({row.term for row in prefilter_terms.select("term").collect()})


def _cosine_upper_bound(
    terms: Column, vocabulary: Sequence[str], n_templates: int
) -> Column:
    """Return an upper bound on a passage's cosine similarity with any template.

    Out-of-vocabulary terms only increase the passage's norm, and weigh least if each occurs once.
    Known terms weigh most if they are equally frequent and each appears in only one template.
    """

    def compute_bound(known_terms: Column) -> Column:
        n_distinct = size(array_distinct(known_terms))
        max_weight = (1 + ln(try_divide(size(known_terms), n_distinct))) * _idf(
            n_templates, lit(1)
        )
        oov_squared_norm = (size(array_distinct(terms)) - n_distinct) * _idf(
            n_templates, lit(0)
        ) ** 2
        return 1 / sqrt(1 + oov_squared_norm / (n_distinct * max_weight**2))

    return let(F.filter(terms, lambda term: term.isin(vocabulary)), compute_bound)


def _find_best_matches(
    texts: DataFrame, templates: Sequence[Template], min_cosine: float
) -> DataFrame:
    """Return the best ``license`` and ``cosine`` for each ``content`` with a matching passage."""
    vectors = stage(_build_template_vectors(texts.sparkSession, templates))
    prefilter_terms = _select_prefilter_terms(vectors, min_cosine)
    vocabulary = sorted({row.term for row in vectors.select("term").collect()})

    def has_prefilter_term(terms: Column) -> Column:
        return exists(terms, lambda term: term.isin(prefilter_terms))

    def may_match(terms: Column) -> Column:
        upper_bound = _cosine_upper_bound(terms, vocabulary, len(templates))
        return has_prefilter_term(terms) & (upper_bound >= min_cosine - 1e-6)

    text = col("text")
    full_text = when(col("whole"), array(text)).otherwise(array())
    passages = array_distinct(
        concat(split(text, "\n"), split(text, BLANK_LINE_PATTERN), full_text)
    )
    candidates = posexplode(F.filter(transform(passages, _extract_terms), may_match))
    cosine = F.round(F.sum(col("weight") * col("template_weight")), 6)
    precedence = struct(
        col("license") == ALL_RIGHTS_RESERVED, -col("cosine"), "license", "cosine"
    )
    return (
        texts.filter(has_prefilter_term(_extract_terms(text)))
        .select("content", candidates.alias("passage", "terms"))
        .repartition("content")
        .distinct()
        .select("content", "passage", explode("terms").alias("term"))
        .groupBy("content", "passage", "term")
        .count()
        .join(
            broadcast(vectors.select("term", "n_templates").distinct()), "term", "left"
        )
        .withColumn("weight", _normalized_tfidf(len(templates), "content", "passage"))
        .join(broadcast(vectors.drop("n_templates")), "term")
        .groupBy("content", "passage", "template", "license")
        .agg(cosine.alias("cosine"), bool_or(_is_informative_term()).alias("telling"))
        .filter((col("cosine") >= min_cosine) & col("telling"))
        .groupBy("content")
        .agg(F.min(precedence).alias("best"))
        .select("content", "best.license", "best.cosine")
    )


def _directory_segments() -> Column:
    """Return the directory names in ``path``, or an empty array for a top-level file."""

    def extract_directories(parts: Column) -> Column:
        return F.filter(
            parts, lambda part, idx: (idx < size(parts) - 1) & ~part.isin("", ".")
        )

    return let(split("path", "/"), extract_directories)


def _find_nearest_licenses(files: DataFrame, license_files: DataFrame) -> DataFrame:
    """Find the best license file in each ``directory``, falling back to its nearest ancestor."""
    evidence = struct("license", "license_path", "license_cosine")
    is_reserved_or_unknown = col("license").isin(ALL_RIGHTS_RESERVED, UNKNOWN_LICENSE)
    precedence = struct(is_reserved_or_unknown, -zeroifnull("license_cosine"), evidence)
    declared_licenses = license_files.groupBy(
        _directory_segments().alias("ancestor")
    ).agg(min_by(evidence, precedence).alias("evidence"))
    depths = sequence(lit(0), size("directory"))
    ancestors = transform(depths, lambda depth: F.slice("directory", 1, depth))
    return (
        files.select(_directory_segments().alias("directory"))
        .distinct()
        .withColumn("ancestor", explode(ancestors))
        # Stage first: Spark cannot split a skewed ancestor key directly after an aggregation.
        .join(stage(declared_licenses), "ancestor")
        .groupBy("directory")
        .agg(max_by("evidence", size("ancestor")).alias("evidence"))
        .select("directory", "evidence.*")
    )
