"""Detect each file's licence from its own text or from the nearest ancestor licence file.

Uses only built-in Spark functions, so no Python runs on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zeroifnull,
)

from fitsync.llm.batches import sanitized_text
from fitsync.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from fitsync.llm.storage import MaterializeFn, stored, workspace
from fitsync.operators.joins import lookup_join

UNRECOGNISED = "NOASSERTION"

# Bounds the broadcast size: the template vectors have fewer entries than the templates have characters.
MAX_TEMPLATE_CHARS = 4 * 1024**2

# LICENSE, MIT-LICENSE.txt and COPYING.LESSER are licence files, but license_utils.py is not.
_SHORT_NAME_PATTERN = r"(apache|bsd|cc|gfdl|[al]?gpl|isc|lesser|lib|mit|mpl|zlib)v?\d*+"
_LICENSE_FILE_PATTERN = (
    rf"(?i)(^|/)({_SHORT_NAME_PATTERN}[-_.])?(licen[cs]e|copying|unlicense)v?\d*+"
    rf"([-_][^/.]*+|\.({_SHORT_NAME_PATTERN}|\d++|txt|md|markdown|rst))*$"
)
_LEGAL_KEYWORD_PATTERN = (
    r"licen[cs]|copyright|rights reserved|public domain|creative commons|redistribut"
)
# A notice also spans grants, conditions and disclaimers, which may not contain a legal keyword.
_LEGAL_CONTEXT_PATTERN = (
    rf"{_LEGAL_KEYWORD_PATTERN}|permi[st]|distribut|conditions|warrant|liab|merchantab|disclaim|damages"
    r"|[gm]pl\b"
)
_BLOCK_COMMENT_PATTERN = (
    r"(?s)/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|\"{3}.*?\"{3}|'{3}.*?'{3}"
)
_COMMENT_LINE_PATTERN = r"[ \t]*+(?:#(?!!)|//|--|;|%|\*).*+"
_LINE_COMMENTS_PATTERN = (
    rf"(?dm)^{_COMMENT_LINE_PATTERN}(?:\n\s*+{_COMMENT_LINE_PATTERN})*+"
)
# A notice may have no delimiter separating it from the surrounding text, so match its lines by keyword.
_LEGAL_LINE_PATTERN = rf"(?=.*?(?:{_LEGAL_CONTEXT_PATTERN})).*+"
_NEARBY_LEGAL_LINES_PATTERN = (
    rf"(?dm)^{_LEGAL_LINE_PATTERN}(?:(?:\n++.*+){{0,4}}?\n++{_LEGAL_LINE_PATTERN})*+"
)
_LEGAL_SPAN_PATTERN = rf"(?dm)^{_LEGAL_LINE_PATTERN}(?s:.*)\n{_LEGAL_LINE_PATTERN}"
# A blank line, or one containing only comment markers or a horizontal rule.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
_TERM_PATTERN = r"\d[\d.]*\d|\d|\p{L}+"

# Licence files are split into sections at the opening words of templates at least this long.
_SECTION_CHARS = 300
_OPENING_WORDS = 8

Templates = Mapping[str, Sequence[str]]


def scan_licenses(
    files: DataFrame, templates: Templates = TEMPLATES, min_similarity: float = 0.65
) -> DataFrame:
    """Detect the licence of each file, given ``doc_id``, ``path`` and ``text`` columns.

    A file's *notices* are the lines, comments, paragraphs and runs of legal lines or paragraphs,
    anywhere in its text, that contain a legal keyword. A file named like LICENSE or COPYING is also
    split into *sections*, each starting where a licence text begins. Each notice is matched to the
    template with the highest TF-IDF cosine similarity, provided it is at least ``min_similarity``.
    Within a file, a grant takes precedence over "all rights reserved". Next, the earliest section
    is preferred, because later ones usually cover bundled works and single lines may mention any
    licence. Remaining ties are broken by higher similarity, then by licence name.

    A file with no match inherits from the nearest enclosing directory that has licence files.
    Within that directory the LGPL takes precedence over the GPL, whose text must accompany it.
    An unmatched licence file is ``NOASSERTION`` and shadows licence files in parent directories.

    Returns one row per input row: ``doc_id``, ``path``, ``origin`` (``own``, ``inherited`` or
    ``none``), ``license``, ``similarity``, ``license_path`` (the file that declares the licence) and
    ``licenses`` (all licences declared by its sections or, if inherited, by the directory's licence
    files). Other input columns are ignored. A null or empty text has no notices, and a null path has
    no directory. Paths are split on ``/`` and directories are compared as strings.
    """
    spark = files.sparkSession
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    with workspace(spark) as materialize:
        texts = files.select("doc_id", "path", lower(sanitized_text()).alias("text"))
        texts = texts.withColumn("is_license_file", is_license_file)
        notices = when(is_license_file, array("text")).otherwise(
            _extract_notices(col("text"))
        )
        content_cols = ["is_license_file", "notices"]
        key_cols = {
            "wording": when(
                size("notices") > 0, unhex(md5(to_json(struct(*content_cols))))
            ),
            "file_no": monotonically_increasing_id(),
        }
        scanned = materialize(
            texts.withColumn("notices", notices).drop("text").withColumns(key_cols)
        )
        # Notices repeat across millions of files, so deduplicate and match each distinct set once.
        with_notices = scanned.filter("wording IS NOT NULL")
        min_file_no = F.min("file_no").alias("file_no")
        first_files = materialize(
            with_notices.groupBy("wording").agg(min_file_no).drop("wording")
        )
        # Materialise, or Spark would push a filter on the notices below the join and split every duplicate.
        notice_sets = materialize(
            with_notices.join(first_files, "file_no", "left_semi").select(
                "wording", *content_cols
            )
        )
        template_vectors = _vectors(spark, templates, materialize)
        matches = materialize(
            _find_best_matches(
                _with_sections(notice_sets, templates), template_vectors, min_similarity
            )
        )
        return stored(
            _inherit_directory_licenses(
                materialize(_with_file_license(scanned, matches))
            )
        )


def _with_sections(notice_sets: DataFrame, templates: Templates) -> DataFrame:
    """Split licence files into notices, listing sections first and their count in ``sections``."""
    longest_texts = (
        max(texts, key=len).lower() for texts in templates.values() if texts
    )
    opening_patterns = {
        r"\W++".join(re.findall(r"\w+", text, re.ASCII)[:_OPENING_WORDS])
        for text in longest_texts
        if len(text) >= _SECTION_CHARS
    }
    full_text = col("notices")[0]
    is_license_file = col("is_license_file")
    segments = split(
        full_text,
        rf"(?m)^(?=[^\w\n]*+(?:{'|'.join(['(?!)', *sorted(opening_patterns)])}))",
    )
    long_segments = F.filter(
        segments, lambda segment: length(segment) >= _SECTION_CHARS
    )
    sections = when(size(long_segments) > 1, long_segments).otherwise(col("notices"))
    license_file_notices = when(
        is_license_file, concat("sections", _extract_notices(full_text))
    )
    return notice_sets.withColumn("sections", when(is_license_file, sections)).select(
        "wording",
        license_file_notices.otherwise(col("notices")).alias("notices"),
        zeroifnull(array_size("sections")).alias("sections"),
    )


def _extract_notices(full_text: Column) -> Column:
    text = regexp_replace(full_text, r"\r\n?", "\n")
    paragraphs = split(text, _PARAGRAPH_BREAK_PATTERN)
    # Carriage returns were removed above, so one can be the sentinel for each non-legal paragraph.
    masked_paragraphs = transform(
        paragraphs,
        lambda paragraph: when(
            paragraph.rlike(_LEGAL_CONTEXT_PATTERN), paragraph
        ).otherwise("\r"),
    )
    block_patterns = (
        _BLOCK_COMMENT_PATTERN,
        _LINE_COMMENTS_PATTERN,
        _NEARBY_LEGAL_LINES_PATTERN,
        _LEGAL_SPAN_PATTERN,
    )
    candidates = concat(
        split(text, "\n"),
        paragraphs,
        split(array_join(masked_paragraphs, "\n"), r"\n?\r\n?"),
        *[regexp_extract_all(text, lit(pattern), 0) for pattern in block_patterns],
    )
    notices = array_distinct(
        F.filter(candidates, lambda candidate: candidate.rlike(_LEGAL_KEYWORD_PATTERN))
    )
    return when(full_text.rlike(_LEGAL_KEYWORD_PATTERN), notices).otherwise(array())


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Return one row per text and term, with the sublinear term frequency ``1 + log(count)``."""
    normalized = replace(lower("text"), lit("licenc"), lit("licens"))
    terms = texts.select(
        *keys, explode(regexp_extract_all(normalized, lit(_TERM_PATTERN), 0))
    )
    grouped = terms.groupBy(*keys, col("col").alias("term"))
    return grouped.agg((1 + log(count("*"))).alias("frequency"))


def _vectors(
    spark: SparkSession, templates: Templates, materialize: MaterializeFn
) -> tuple[DataFrame, Column]:
    """Return an inverted index of term IDFs and template weights, and the out-of-vocabulary IDF."""
    template_pairs = [
        (name, text) for name, texts in templates.items() for text in texts
    ]
    if not 0 < sum(len(text) for _, text in template_pairs) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"The templates must hold 1 to {MAX_TEMPLATE_CHARS} characters"
        )

    def compute_idf(document_frequency: Column) -> Column:
        return 1 + log((1 + len(template_pairs)) / (1 + document_frequency))

    rows = array(
        *[struct(lit(n), *map(lit, pair)) for n, pair in enumerate(template_pairs)]
    )
    texts = spark.range(1, numPartitions=1).select(inline(rows))
    terms = _term_frequencies(
        texts.toDF("template", "license", "text"), "template", "license"
    )
    terms = terms.withColumn(
        "idf", compute_idf(count("*").over(Window.partitionBy("term")))
    )
    weight = col("frequency") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    postings = collect_list(struct("template", "license", "weight")).alias("postings")
    vocabulary = (
        terms.withColumn("weight", weight / norm).groupBy("term", "idf").agg(postings)
    )
    return materialize(vocabulary), compute_idf(lit(0))


def _find_best_matches(
    notice_sets: DataFrame,
    template_vectors: tuple[DataFrame, Column],
    min_similarity: float,
) -> DataFrame:
    vocabulary, unknown_idf = template_vectors
    notices = notice_sets.select("*", posexplode("notices").alias("place", "text"))
    notices = notices.select(
        "wording", struct("place", "sections").alias("notice"), "text"
    )
    # Every grouping below includes ``wording`` in its key, so a single shuffle serves them all.
    terms = _term_frequencies(notices.repartition("wording"), "wording", "notice")
    weight = col("frequency") * coalesce("idf", unknown_idf)
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("wording", "notice")))
    weight_pairs = (
        terms.join(broadcast(vocabulary.drop("postings")), "term", "left")
        .select("wording", "notice", "term", (weight / norm).alias("own_weight"))
        .join(broadcast(vocabulary.drop("idf")), "term")
        .select("wording", "notice", "own_weight", inline("postings"))
    )
    cosine = F.round(F.sum(col("own_weight") * col("weight")), 6).alias("similarity")
    similarities = weight_pairs.groupBy("wording", "notice", "template", "license").agg(
        cosine
    )
    candidates = similarities.filter(col("similarity") >= min_similarity)
    match = struct("license", "similarity")
    best_per_notice = candidates.groupBy("wording", "notice").agg(
        min_by(match, _match_sort_key()).alias("best")
    )
    is_granting_section = (col("place") < col("sections")) & (
        col("license") != ALL_RIGHTS_RESERVED
    )
    return (
        best_per_notice.select("wording", "notice.*", "best.*")
        .groupBy("wording")
        .agg(
            min_by(match, _match_sort_key(least("place", "sections"))).alias("best"),
            collect_set(when(is_granting_section, col("license"))).alias("licenses"),
        )
        .select("wording", "best.*", "licenses")
    )


def _match_sort_key(*ranks: Column) -> Column:
    """Return a key that sorts the best match first. ``ranks`` take precedence over similarity."""
    name = col("license")
    return struct(
        name == UNRECOGNISED,
        name == ALL_RIGHTS_RESERVED,
        *ranks,
        -col("similarity"),
        name,
    )


def _with_file_license(scanned: DataFrame, matches: DataFrame) -> DataFrame:
    # Most files have no notice. Keep their null keys out of the join to avoid skew.
    has_notice = col("wording").isNotNull()
    matched = scanned.filter(has_notice).join(matches, "wording", "left")
    files = matched.unionByName(scanned.filter(~has_notice), allowMissingColumns=True)
    own_license = coalesce("license", when(col("is_license_file"), UNRECOGNISED))
    all_licenses = array_union(array(own_license), coalesce("licenses", array()))
    path_parts = split("path", "/")
    return files.drop("wording", "notices", "file_no").withColumns(
        {
            "license": own_license,
            "licenses": sort_array(all_licenses),
            "directory": array_join(
                F.slice(path_parts, 1, array_size(path_parts) - 1), "/"
            ),
        }
    )


def _licenses_by_directory(license_files: DataFrame, license_info: Column) -> DataFrame:
    sort_key = struct(_match_sort_key(), "path")
    lgpl_override = when(col("best.license").startswith("GPL-"), col("lesser"))
    effective_license = coalesce(lgpl_override, "best").withField(
        "licenses", sort_array("listed")
    )
    return (
        license_files.withColumn("listed", explode("licenses"))
        .groupBy(col("directory").alias("ancestor"))
        .agg(
            min_by(license_info, sort_key).alias("best"),
            min_by(
                license_info, when(col("license").startswith("LGPL-"), sort_key)
            ).alias("lesser"),
            collect_set("listed").alias("listed"),
        )
        .select("ancestor", effective_license.alias("stated"))
    )


def _inherit_directory_licenses(files: DataFrame) -> DataFrame:
    """Resolve each directory's licence once by joining its ancestors to directories with a licence file."""
    license_info = struct(
        "license", "similarity", col("path").alias("license_path"), "licenses"
    )
    directory_licenses = _licenses_by_directory(
        files.filter("is_license_file"), license_info
    )
    path_parts = split("directory", "/")
    ancestors = transform(
        sequence(lit(0), array_size(path_parts)),
        lambda depth: array_join(F.slice(path_parts, 1, depth), "/"),
    )
    directories = files.filter(col("license").isNull()).select("directory").distinct()
    directory_ancestors = directories.select(
        "directory", posexplode(ancestors).alias("depth", "ancestor")
    )
    licensed_ancestors = lookup_join(
        directory_ancestors, directory_licenses, ["ancestor"], "inner"
    )
    nearest_licenses = licensed_ancestors.groupBy("directory").agg(
        max_by("stated", "depth").alias("nearest")
    )

    has_own_license = col("license").isNotNull()
    origin = when(has_own_license, "own").when(col("nearest").isNotNull(), "inherited")
    return (
        lookup_join(files, nearest_licenses, ["directory"])
        .withColumn(
            "applies", when(has_own_license, license_info).otherwise(col("nearest"))
        )
        .select("doc_id", "path", origin.otherwise("none").alias("origin"), "applies.*")
    )
