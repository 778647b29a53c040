"""Detect each file's license from its own notices or the nearest license file up the folder tree."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from quotelake.llm.license_templates import TEMPLATES
from quotelake.llm.rows import unwrap_rows, wrap_rows
from quotelake.scaling.keyed import join_lookup
from quotelake.scaling.projection import evaluate_once
from quotelake.workspace import broadcast_if_small, materialize

UNRECOGNISED = "NOASSERTION"
NOTICE = "notice"
LICENSE_FILE = "license_file"
INHERITED = "inherited"

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)"
    r"(?:[-_][\w-]+(?:\.\d+)*)?(?:\.(?:txt|md|rst|lesser))?$"
)
# Every license notice contains at least one of these keywords.
_LEGAL_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|public domain|permission|redistribut|warrant"
    r"|creative commons|cc[ -]by|cc0"
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Replace ``text`` with ``license``, ``similarity``, ``origin`` and ``license_path``.

    ``files`` must have ``repository``, ``path`` and ``text`` columns. Each file's header and any
    lines or paragraphs containing legal keywords are compared with ``templates``, a sequence of
    (license, text) pairs, using cosine similarity of unigram and bigram TF-IDF vectors. Among
    matches scoring at least ``min_similarity``, the one with the most matching text is selected.
    Ties resolve to the license name that sorts last.

    An unmatched file inherits from the nearest enclosing folder that contains license files.
    Multiple licenses are joined with AND. An unrecognised license file yields ``NOASSERTION``, so
    it still overrides licenses higher in the tree. If there is nothing to inherit, all four
    columns are null. A null text has no notice, a null path belongs to no folder, and
    ``repository`` is compared null-safely.
    """
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    rows = materialize(
        wrap_rows(
            files,
            is_license_file=is_license_file,
            passages=_extract_legal_passages(is_license_file),
        )
        .withColumn("row", col("row").dropFields("text"))
        .withColumn("notices", when(size("passages") > 0, xxhash64("passages")))
    )
    matches = broadcast_if_small(_find_best_matches(rows, templates, min_similarity))
    path_parts = F.filter(split("row.path", "/"), lambda part: ~part.isin("", "."))
    rows = join_lookup(rows, matches, ["notices"], "left").select(
        "row",
        "row.repository",
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias("folder"),
        "is_license_file",
        coalesce("license", when(col("is_license_file"), UNRECOGNISED)).alias(
            "license"
        ),
        "similarity",
    )

    origin = when(col("is_license_file"), LICENSE_FILE).otherwise(NOTICE)
    direct_match = struct(
        "license", "similarity", origin.alias("origin"), col("row.path").alias("path")
    )
    resolved_license = when(isnotnull("license"), direct_match).otherwise(col("terms"))
    return unwrap_rows(
        join_lookup(
            rows, _resolve_inherited_licenses(rows), ["repository", "folder"], "left"
        ),
        license=resolved_license["license"],
        similarity=resolved_license["similarity"],
        origin=resolved_license["origin"],
        license_path=resolved_license["path"],
    )


def _extract_legal_passages(is_license_file: Column) -> Column:
    """Extract the lines and paragraphs that contain legal keywords, plus a header.

    The header is the matching paragraphs concatenated, or the full text for a license file.
    """
    text = col("text")
    lines, paragraphs = (
        F.filter(
            split(text, delimiter), lambda part: part.rlike(_LEGAL_KEYWORD_PATTERN)
        )
        for delimiter in ("\n", r"\n[ \t\r]*+\n")
    )
    header = when(is_license_file, text).otherwise(array_join(paragraphs, "\n"))
    passages = array_distinct(concat(lines, paragraphs, array(header)))
    return when(is_license_file | text.rlike(_LEGAL_KEYWORD_PATTERN), passages)


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram ``term``."""
    words = regexp_extract_all(lower("text"), lit(r"\p{L}+|\d+(?:\.\d+)?"), 0)
    bigrams = transform(
        "words", lambda word, i: concat(word, lit(" "), get("words", i + 1))
    )
    return (
        texts.select(*keys, evaluate_once(words=words))
        .select(*keys, explode(concat("words", array_compact(bigrams))).alias("term"))
        .groupBy(*keys, replace("term", lit("licenc"), lit("licens")).alias("term"))
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of the templates, with ``idf`` and ``postings`` for each ``term``."""
    template_array = from_json(lit(json.dumps(templates)), "array<array<string>>")
    pair = col("pair")
    template_texts = (
        spark.range(1, numPartitions=1)
        .select(posexplode(template_array).alias("template", "pair"))
        .select("template", pair[0].alias("license"), pair[1].alias("text"))
    )
    idf = 1 + log(
        (1 + len(templates)) / (1 + count("*").over(Window.partitionBy("term")))
    )
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight**2).over(Window.partitionBy("template")))
    posting = struct("template", "license", "norm", weight.alias("weight"))
    return (
        _term_frequencies(template_texts, "template", "license")
        .withColumn("idf", idf)
        .withColumn("norm", norm)
        .groupBy("term", "idf")
        .agg(collect_list(posting).alias("postings"))
    )


def _find_best_matches(
    rows: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best ``license`` and ``similarity`` per ``notices`` hash, scoring each once."""
    index = _build_template_index(rows.sparkSession, templates)

    passage_keys = ["notices", "passage"]
    distinct_notices = (
        rows.select("notices", "passages").dropna().dropDuplicates(["notices"])
    )
    passages = distinct_notices.select(
        "notices", posexplode("passages").alias("passage", "text")
    )
    # Out-of-vocabulary terms, such as names and years, get the minimum IDF.
    terms = join_lookup(
        _term_frequencies(passages, *passage_keys),
        broadcast_if_small(index),
        ["term"],
        "left",
    ).withColumn("own", col("tf") * coalesce("idf", lit(1.0)))
    passage_norms = terms.groupBy(*passage_keys).agg(
        sqrt(F.sum(col("own") ** 2)).alias("length")
    )
    dot_products = (
        terms.select(*passage_keys, "own", inline("postings"))
        .groupBy(*passage_keys, "template", "license", "norm")
        .agg(F.sum(col("own") * col("weight")).alias("product"))
    )

    similarity = F.round(col("product") / col("length") / col("norm"), 6)
    match_score = F.round(col("best.similarity") ** 2 * col("best.norm"), 6)
    return (
        dot_products.join(passage_norms, passage_keys)
        .withColumn("similarity", similarity)
        .filter(col("similarity") >= min_similarity)
        .groupBy(*passage_keys)
        .agg(F.max(struct("similarity", "license", "norm")).alias("best"))
        .groupBy("notices")
        .agg(
            F.max(struct(match_score, "best.license", "best.similarity")).alias("best")
        )
        .select("notices", "best.license", "best.similarity")
    )


def _resolve_inherited_licenses(rows: DataFrame) -> DataFrame:
    """Resolve each folder's ``terms`` from the nearest license files in it or its ancestors."""
    folder_keys = ["repository", "folder"]
    license_terms = struct(
        array_join(sort_array(collect_set("license")), " AND ").alias("license"),
        F.min("similarity").alias("similarity"),
        lit(INHERITED).alias("origin"),
        F.min("row.path").alias("path"),
    )
    folder_licenses = (
        rows.filter("is_license_file")
        .groupBy(*folder_keys)
        .agg(license_terms.alias("terms"))
    )

    folders = rows.select(*folder_keys).dropna(subset="folder").distinct()
    ancestors = folders.withColumn("depth", explode(sequence(lit(0), size("folder"))))
    ancestors = ancestors.withColumn("ancestor", F.slice("folder", 1, col("depth")))
    ancestor_licenses = broadcast_if_small(
        folder_licenses.withColumnRenamed("folder", "ancestor")
    )
    return broadcast_if_small(
        join_lookup(ancestors, ancestor_licenses, ["repository", "ancestor"])
        .groupBy(*folder_keys)
        .agg(max_by("terms", "depth").alias("terms"))
    )
