"""Boilerplate removal: drop lines that appear on many distinct sites.

Only the distinct site count matters, so a line repeated within one large site is not boilerplate.
A HyperLogLog sketch of sites is aggregated for each line hash. The estimates classify lines that
are clearly above or below the threshold, and the few borderline lines are counted exactly.

Only hashes and line numbers are shuffled for this, and everything runs in the JVM.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.keys import hash128, wrap_with_keys
from coursepulse.operators.joins import Lookup
from coursepulse.sources.scratch import materialize

# Estimates within this many standard errors of the threshold fall back to an exact count.
_ERROR_MARGIN_SIGMAS = 6


@dataclass(frozen=True)
class BoilerplateConfig:
    """A line is boilerplate if it occurs with at least ``min_sites`` distinct values of ``site``.

    With ``spare_first``, each such line is kept in the document with the smallest ``doc_id`` that
    contains it (and in exact duplicates of that text), which preserves syndicated articles.
    Each sketch has ``2 ** sketch_bits`` registers; fewer only mean more lines are counted exactly.
    """

    site: str = "source"
    min_sites: int = 10
    spare_first: bool = False
    sketch_bits: int = 12


def clean_texts(
    docs: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return ``doc_id``, ``text`` without boilerplate, ``n_lines`` and ``n_removed`` per document.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Blank lines are never removed, and remaining lines are unchanged. A null site does not count
    towards a line's site count, but its documents are still cleaned.

    There is one output row per input row, including duplicates and null ids; other columns are
    ignored. Texts may have any number of lines; null and empty texts have zero and are returned
    unchanged. Empty input returns no rows.
    """
    text = F.col("row.text")
    return _with_removed_lines(docs, config).select(
        "row.doc_id",
        _remaining_text().alias("text"),
        F.when(text != "", F.size(_split_lines(text)))
        .otherwise(0)
        .cast("long")
        .alias("n_lines"),
        F.zeroifnull(F.array_size("removed")).cast("long").alias("n_removed"),
    )


def remove_boilerplate(
    docs: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Remove boilerplate as in ``clean_texts``, and drop documents that become blank as a result.

    If present, ``n_chars`` is recomputed where the text changes. All other columns are preserved.
    """
    rows = _with_removed_lines(docs, config).withColumn("text", _remaining_text())
    is_unchanged = F.isnull("removed")
    cleaned_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_row = cleaned_row.withField("n_chars", n_chars)
    retained_rows = rows.filter(is_unchanged | F.col("text").rlike(r"[^ \t\r\n]"))
    return retained_rows.select(
        F.when(is_unchanged, F.col("row")).otherwise(cleaned_row).alias("row")
    ).select("row.*")


def find_boilerplate_lines(
    occurrences: DataFrame, config: BoilerplateConfig
) -> DataFrame:
    """Return the ``line`` hashes that appear on at least ``min_sites`` distinct sites.

    ``occurrences`` should be a materialized table with ``line`` and ``site`` columns.
    """
    sketches = occurrences.groupBy("line").agg(
        F.hll_sketch_agg("site", config.sketch_bits).alias("sketch")
    )
    margin = 1 + config.min_sites * _ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(
        2**config.sketch_bits
    )
    excess = F.hll_sketch_estimate("sketch") - config.min_sites
    candidates = materialize(
        sketches.filter(excess >= -margin).select(
            "line", (excess > margin).alias("certain")
        )
    )
    verified = (
        Lookup(candidates.filter("NOT certain").select("line"), ["line"])
        .join(occurrences.select("line", "site"), "left_semi")
        .groupBy("line")
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= config.min_sites)
    )
    return (
        candidates.filter("certain").select("line").unionByName(verified.select("line"))
    )


def _with_removed_lines(docs: DataFrame, config: BoilerplateConfig) -> DataFrame:
    """Return each document as a ``row`` struct with its ``removed`` line numbers (null if none)."""
    occurrences = materialize(_explode_line_occurrences(docs, config.site))
    removals = Lookup.of(find_boilerplate_lines(occurrences, config), ["line"]).join(
        occurrences
    )
    if config.spare_first:
        first_digest = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest")).getField(
            "digest"
        )
        owners = Lookup.of(
            removals.groupBy("line").agg(first_digest.alias("owner")), ["line"]
        )
        removals = owners.join(occurrences).filter(F.col("digest") != F.col("owner"))
    removals_by_text = removals.groupBy("digest").agg(
        F.collect_set("number").alias("removed")
    )
    removal_lookup = Lookup.of(removals_by_text, ["digest"], weight=F.size("removed"))
    return removal_lookup.join(wrap_with_keys(docs, digest=hash128("text")), "left")


def _explode_line_occurrences(docs: DataFrame, site_col: str) -> DataFrame:
    """Return one row per non-blank line: document keys, ``site``, ``number`` and ``line`` hash."""
    content = F.btrim("content", F.lit(" \t\r"))
    doc_cols = ("doc_id", "digest", "site")
    return (
        docs.select("doc_id", hash128("text"), F.col(site_col).cast("string"), "text")
        .toDF(*doc_cols, "text")
        .select(
            *doc_cols,
            F.posexplode(_split_lines(F.col("text"))).alias("number", "content")
        )
        .filter(content != "")
        .select(*doc_cols, "number", F.xxhash64(content).alias("line"))
    )


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(line_numbers, lambda number: lines[number]), "\n"
        )

    # Wrap the split in a single-element array so it is evaluated once, not once per remaining line.
    text = F.col("row.text")
    cleaned_text = F.transform(F.array(_split_lines(text)), join_remaining_lines)[0]
    return F.when(F.isnull("removed"), text).otherwise(cleaned_text)


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")
