"""Detect licenses by the digest of their normalized text.

Copies of a license can differ in case, line breaks, comment markers, list numbering, spelling and
copyright lines. Normalization removes these differences, reducing detection to a hash join on the
digest. Adding, removing or changing any other word prevents a match, so a modified license is never
identified as the original.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.decisions import text_digest
from flagfall.llm.known_licenses import known_licenses
from flagfall.llm.splitters import constant_array
from flagfall.operators.frames import broadcast_if_small
from flagfall.sources.scratch import materialize_as_parquet

# Spelling variants mapped to their canonical form, with spaces and hyphens already removed.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "practis": "practic",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}
SCOPES = ("document", "paragraph", "line")

_COPYRIGHT_PATTERN = r"(?:copyright[ \t]*+(?:\(c\)|[©\d<\[])|©|\(c\)[ \t]*+\d)[^\n]*+"
_LIST_NUMBER_PATTERN = r"(?:\d{1,2}|[a-z])[.)](?=[ \t])"
# Match a copyright notice or list number at the start of a line, after any comment markers.
_IGNORED_TEXT_PATTERN = (
    rf"\n[ \t#*/;!%<>-]*+(?:{_COPYRIGHT_PATTERN}|\(?{_LIST_NUMBER_PATTERN})"
)
_RIGHTS_RESERVED_TEXT = "allrightsreserved"


def license_catalogue(spark: SparkSession) -> DataFrame:
    """Return the built-in licenses and notices as a DataFrame of `license` and `text`."""
    entries = [{"license": name, "text": text} for name, text in known_licenses()]
    return spark.range(1).select(
        F.inline(constant_array(entries, "struct<license: string, text: string>"))
    )


def scan_licenses(docs: DataFrame, catalogue: DataFrame | None = None) -> DataFrame:
    """Detect licenses and return `doc_id`, `license`, `scope` and `licenses` for each input row.

    A `catalogue` entry (`license`, `text`) must match an entire document, paragraph or line.
    `licenses` is the sorted list of all matches. `license` is the match with the widest `scope`,
    with ties broken by name. Both `license` and `scope` are null when nothing matches, including
    for null or empty text. Duplicate rows are preserved. Catalogue entries with a null name or no
    alphanumeric text are ignored.
    """
    catalogue = license_catalogue(docs.sparkSession) if catalogue is None else catalogue
    lookup = catalogue.select(
        "license", _digest(normalize_text(F.col("text"))).alias("unit")
    )
    lookup = materialize_as_parquet(lookup.dropna().distinct(), "license-digests")

    text = F.col("text")
    scope = F.col("scope")
    name = F.col("license")
    paragraphs = F.when(text.contains("\n\n"), F.split(text, "\n\n"))
    texts_by_scope = F.posexplode(
        F.array(F.array(text), paragraphs, F.split(text, "\n"))
    )
    text_units = (
        docs.select("doc_id", text_digest(), normalize_text(text).alias("text"))
        .select("doc_id", "digest", texts_by_scope.alias("scope", "texts"))
        .select("doc_id", "digest", scope, F.explode("texts").alias("text"))
        .withColumn("unit", _digest(text))
    )

    # Keep document-scope rows even when unmatched, so the number of duplicates can be recovered.
    matches = F.sort_array(
        F.collect_set(F.when(name.isNotNull(), F.struct(scope, name)))
    )
    n_document_matches = F.size(F.filter("matches", lambda match: match["scope"] == 0))
    n_copies = F.floor(F.col("n_whole") / F.greatest(n_document_matches, F.lit(1)))
    best_match = F.get("matches", 0)
    return (
        text_units.join(broadcast_if_small(lookup), "unit", "left")
        .filter((scope == 0) | name.isNotNull())
        .groupBy("doc_id", "digest")
        .agg(matches.alias("matches"), F.count_if(scope == 0).alias("n_whole"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), n_copies)))
        .select(
            "doc_id",
            best_match["license"].alias("license"),
            constant_array(SCOPES, "string")[best_match["scope"]].alias("scope"),
            F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
        )
    )


def normalize_text(text: Column) -> Column:
    """Lowercase text, standardize spelling and keep only letters, digits and line breaks.

    Copyright lines and list numbering are removed.
    """
    text = F.lower(F.concat(F.lit("\n"), F.coalesce(text, F.lit(""))))
    text = F.replace(
        F.regexp_replace(text, _IGNORED_TEXT_PATTERN, "\n"), F.lit("&"), F.lit("and")
    )
    # Most removed characters are spaces, and a literal replace is much cheaper than a regex.
    text = F.regexp_replace(F.replace(text, F.lit(" ")), r"[^\p{L}\p{N}\n]++", "")
    return reduce(
        lambda text, pair: F.replace(text, *map(F.lit, pair)),
        EQUIVALENT_SPELLINGS.items(),
        text,
    )


def _digest(normalized_text: Column) -> Column:
    """Return the SHA-256 of the text with line breaks removed, or null if that text is empty.

    "All rights reserved" is part of the copyright notice, so it is ignored unless it is the entire
    text.
    """
    single_line = F.replace(normalized_text, F.lit("\n"))
    stripped = F.nullif(F.replace(single_line, F.lit(_RIGHTS_RESERVED_TEXT)), F.lit(""))
    return F.sha2(F.coalesce(stripped, F.nullif(single_line, F.lit(""))), 256)
