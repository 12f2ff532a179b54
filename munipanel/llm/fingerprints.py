"""I-Match fingerprints, using only built-in Spark functions.

Based on Chowdhury et al., "Collection statistics for fast duplicate document detection" (2002), and Kołcz et al.,
"Improved robustness of signature-based near-replica detection via lexicon randomization" (2004).

The lexicon consists of terms with mid-range inverse document frequency (IDF). A text's distinct lexicon terms are
sorted and hashed once for each of several random subsets of the lexicon:

- The broad subsets are the full lexicon and four subsets that each omit a quarter of it. Texts that match on any
  of them are near duplicates, and can be found with an equi-join on `match_keys`.
- The narrow subsets split the lexicon into parts that successively halve in size. However long a text is, some
  contain only one or two of its terms, so they still match after heavy edits. They provide the graded
  `fingerprint_similarity` score.

A text's terms stay in the lexicon no matter how often it is duplicated. A text with too few lexicon terms falls
back to a secondary lexicon: all of its own terms.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    explode,
    expr,
    first,
    flatten,
    least,
    lit,
    log,
    lower,
    lpad,
    posexplode_outer,
    regexp_extract_all,
    shiftright,
    size,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from munipanel.functions.expressions import quoted
from munipanel.llm.tables import sanitize_text
from munipanel.operators.joins import lookup_join
from munipanel.scratch import stage_to_parquet

IDF_RANGE = (math.log(10), math.log(10_000))
MIN_TERMS = 5
# A text with a higher fraction of common terms is assumed to be one of the duplicates that made them common.
MAX_COMMON_SHARE = 0.75
BROAD_SUBSETS, BROAD_DIGITS = 5, 16
NARROW_COLUMNS = 8
NARROW_LEVELS = 8
NARROW_DIGITS = 4

_LEXICON_ROW_BYTES = 32


def build_lexicon(
    documents: DataFrame,
    idf_range: tuple[float, float] = IDF_RANGE,
    *,
    mark_stop_terms: bool = False,
) -> DataFrame:
    """Return the hashed `term`s whose IDF is within `idf_range`, or is below it only because of duplicates.

    IDF is ln(rows / rows containing the term). A large cluster of exact or near duplicates makes all of its terms
    common, so a term is excluded as a stop term only if it is also too common among rows that do not consist mostly
    of common terms. With `mark_stop_terms`, stop terms are kept and flagged `is_stop` instead, which lets
    `fingerprint_texts` produce the same fingerprints with less memory.

    The range bounds the lexicon regardless of corpus size: it has at most e ** idf_range[1] times as many terms as
    the average document.
    """
    min_idf, max_idf = idf_range
    doc_freqs = (
        documents.select(explode(_hash_distinct_terms(sanitize_text())).alias("term"))
        .groupBy("term")
        .count()
    )
    idf = log(documents.count() / col("count"))
    candidates = stage_to_parquet(doc_freqs.filter(idf <= max_idf))
    stop_terms = _find_stop_terms(documents, candidates.filter(idf < min_idf), min_idf)
    if mark_stop_terms:
        flagged = candidates.select("term").join(
            stop_terms.withColumn("is_stop", lit(True)), "term", "left"
        )
        return stage_to_parquet(flagged.fillna(False))
    return stage_to_parquet(
        candidates.select("term").join(stop_terms, "term", "left_anti")
    )


def fingerprint_texts(
    documents: DataFrame, lexicon: DataFrame, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Replace `text` with a hexadecimal `fingerprint`, overwriting any existing `fingerprint` column.

    Terms are lowercased sequences of letters and digits. Null texts are treated as empty, and identical texts have
    identical fingerprints. A text with fewer than `MIN_TERMS` lexicon terms is hashed on all its terms instead. A
    broad hash of fewer than `MIN_TERMS` terms would match unrelated texts, so it also includes all the text's terms,
    or the text itself if it has none.

    A task sorts every term it aggregates, so only terms missing from the lexicon are collected. These and any flagged
    stop terms are then removed from the text's terms. The aggregation groups by `keys` and text, which avoids a
    shuffle if the input is partitioned by one of the keys. Keys may be null. Rows with the same keys and text are
    deduplicated; their terms are merged before the shuffle, so a group is never larger than one text.
    """
    other_cols = [
        quoted(column)
        for column in documents.columns
        if column.lower() not in ("text", "fingerprint")
    ]
    key_aliases = [f"key{idx}" for idx in range(len(keys))]
    exploded = documents.select(
        *(col(quoted(key)).alias(name) for key, name in zip(keys, key_aliases)),
        xxhash64(sanitize_text()).alias("text_hash"),
        struct(*other_cols).alias("row"),
        _hash_distinct_terms(sanitize_text()).alias("terms"),
    ).select("*", posexplode_outer("terms").alias("place", "term"))
    # Keep the other columns and the full term list only on each text's first exploded row.
    exploded = exploded.select(
        *key_aliases,
        "text_hash",
        "term",
        expr("if(place > 0, NULL, struct(row, terms)) AS whole"),
    )
    lexicon_terms = lexicon.select("term", lit(True).alias("is_known"))
    joined = lookup_join(
        exploded, lexicon_terms, ["term"], lexicon.count() * _LEXICON_ROW_BYTES
    )
    aggregated = (
        joined.withColumn("rare", expr("if(is_known, NULL, term)"))
        .filter("rare IS NOT NULL OR whole IS NOT NULL")
        .groupBy(*key_aliases, "text_hash")
        .agg(
            first("whole", ignorenulls=True).alias("whole"),
            collect_set("rare").alias("rare"),
        )
    )
    excluded_terms = col("rare")
    if "is_stop" in lexicon.columns:
        excluded_terms = concat(
            excluded_terms, lexicon.filter("is_stop").agg(collect_list("term")).scalar()
        )
    with_terms = aggregated.withColumn(
        "listed", array_except("whole.terms", excluded_terms)
    ).selectExpr(
        "whole.row",
        f"sort_array(if(size(listed) < {MIN_TERMS}, whole.terms, listed)) AS terms",
        "whole.terms AS all_terms",
        "text_hash",
    )
    fallback_hash = expr(
        "if(size(all_terms) > 0, xxhash64(sort_array(all_terms)), text_hash)"
    )
    hashes = concat(
        _broad_hashes(col("terms"), fallback_hash), _narrow_hashes(col("terms"))
    )
    return with_terms.withColumn("fingerprint", lower(array_join(hashes, ""))).select(
        "row.*", "fingerprint"
    )


def match_keys(fingerprint: Column) -> Column:
    """Extract a fingerprint's broad subset hashes. Texts that share any of them are near duplicates."""
    starts = range(1, BROAD_SUBSETS * BROAD_DIGITS, BROAD_DIGITS)
    return array(*(substring(fingerprint, start, BROAD_DIGITS) for start in starts))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the weighted fraction of matching subsets, from 0 to 1. Only identical fingerprints score 1.

    A subset containing a single term across both texts matches as often as their lexicon terms do. Each subset is
    therefore weighted by the inverse square of its term count, and the result approximates Jaccard similarity.
    """

    def add_subset_weight(acc: Column, start: Column) -> Column:
        a, b = (
            substring(fingerprint, start, NARROW_DIGITS)
            for fingerprint in (left, right)
        )
        n_a, n_b = (
            conv(substring(subset_hash, 1, 1), 16, 10).cast("int")
            for subset_hash in (a, b)
        )
        weight = coalesce(
            try_divide(lit(1.0), F.pow(when(a == b, n_a).otherwise(n_a + n_b), 2)),
            lit(0.0),
        )
        return when(a == b, array(acc[0] + weight, acc[1])).otherwise(
            array(acc[0], acc[1] + weight)
        )

    n_matching = size(array_intersect(match_keys(left), match_keys(right)))
    broad_weights = array(n_matching / 16**2, (BROAD_SUBSETS - n_matching) / 16**2)
    starts = [
        BROAD_SUBSETS * BROAD_DIGITS + 1 + NARROW_DIGITS * n
        for n in range(NARROW_COLUMNS * NARROW_LEVELS)
    ]
    return aggregate(
        lit(starts),
        broad_weights,
        add_subset_weight,
        lambda acc: acc[0] / (acc[0] + acc[1]),
    )


def _hash_distinct_terms(text: Column) -> Column:
    terms = regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(transform(terms, lambda term: xxhash64(term)))


def _find_stop_terms(
    documents: DataFrame, common_terms: DataFrame, min_idf: float
) -> DataFrame:
    """Return the `common_terms` whose IDF stays below `min_idf` in rows with at most `MAX_COMMON_SHARE` of such terms.

    The common terms fit in one array: there are at most e ** min_idf times as many as the average document has terms.
    """
    common_in_doc = array_intersect(
        common_terms.agg(collect_list("term")).scalar(), "terms"
    )
    doc_terms = documents.select(_hash_distinct_terms(sanitize_text()).alias("terms"))
    doc_terms = doc_terms.select(
        size("terms").alias("n_terms"), common_in_doc.alias("held")
    )
    # Append a null sentinel term to every counted row, so that its count is the row count.
    counted_terms = expr(
        f"if(size(held) <= {MAX_COMMON_SHARE} * n_terms, concat(held, array(bigint(NULL))), NULL)"
    )
    doc_freqs = stage_to_parquet(
        doc_terms.select(explode(counted_terms).alias("term")).groupBy("term").count()
    )
    n_rows = doc_freqs.agg(F.max("count")).scalar()
    return doc_freqs.filter(
        col("term").isNotNull() & (log(n_rows / col("count")) < min_idf)
    ).select("term")


def _broad_hashes(terms: Column, fallback_hash: Column) -> Column:
    """Hash each broad subset. Pairs of bits in a term's hash determine which subsets omit it."""

    def drop_quarter(idx: int) -> Column:
        return F.filter(terms, lambda term: term.bitwiseAND(3 << 2 * idx) != 0)

    def hash_subset(subset: Column, idx: Column) -> Column:
        digest = xxhash64(idx, subset, when(size(subset) < MIN_TERMS, fallback_hash))
        return lpad(F.hex(digest), BROAD_DIGITS, "0")

    return transform(
        array(terms, *map(drop_quarter, range(BROAD_SUBSETS - 1))), hash_subset
    )


def _narrow_hashes(terms: Column) -> Column:
    """Hash each narrow subset, assigning terms by hash bits that the broad subsets do not use.

    One bit range selects a term's bucket (one of `NARROW_COLUMNS`), and the lowest set bit of another its level.
    Each subset hash has one hex digit for the term count, capped at 15, and three for a hash of the terms.
    """

    def filter_bucket(bucket: Column) -> Column:
        return F.filter(
            terms,
            lambda term: shiftright(term, 16).bitwiseAND(NARROW_COLUMNS - 1) == bucket,
        )

    def split_into_levels(bucket_terms: Column) -> Column:
        return transform(
            lit([1 << level for level in range(NARROW_LEVELS)]),
            lambda bit: F.filter(
                bucket_terms,
                lambda term: shiftright(term, 32).bitwiseAND(2 * bit - 1) == bit,
            ),
        )

    def hash_subset(subset: Column) -> Column:
        digest = least(size(subset), lit(15)) * 0x1000 + xxhash64(subset).bitwiseAND(
            0xFFF
        )
        return lpad(F.hex(digest), NARROW_DIGITS, "0")

    buckets = transform(lit(list(range(NARROW_COLUMNS))), filter_bucket)
    return transform(flatten(transform(buckets, split_into_levels)), hash_subset)
