"""Licence texts and notices, found by the digest of their canonical form.

A text and a known licence match when they are equal after normalisation:
case, punctuation, white space, copyright lines and equivalent spellings do
not count.  The whole text of a document is looked up, and so is each of its
lines, which catches one-line notices, also behind a copyright.  Everything is built-in functions and
one hash join with the small table of known digests.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.license_texts import KNOWN_LICENSES

#: Spellings that count as one; the right one is the canonical spelling.
EQUIVALENT_SPELLINGS = (
    ("licence", "license"),
    ("licenced", "licensed"),
    ("acknowledgement", "acknowledgment"),
    ("analogue", "analog"),
    ("authorisation", "authorization"),
    ("authorised", "authorized"),
    ("copyright owner", "copyright holder"),
    ("favour", "favor"),
    ("fulfilment", "fulfillment"),
    ("merchantibility", "merchantability"),
    ("modelled", "modeled"),
    ("non commercial", "noncommercial"),
    ("organisation", "organization"),
    ("per cent", "percent"),
    ("programme", "program"),
    ("sub license", "sublicense"),
    ("whilst", "while"),
    ("wilful", "willful"),
    ("https", "http"),
)


#: Every known licence contains one of these, so a text without them is none.
MARKS = ("license", "licence", "permission", "redistribution")


#: The start of a line that states a copyright, in lower case.
COPYRIGHT = r"^[^\p{L}\n]*(copyright\s*(\(c\)|©|\d|\[yyyy)|©|\(c\)\s*copyright)"


def canonical(text: Column) -> Column:
    """Lower-case words separated by single spaces, without copyright lines."""
    out = F.lower(text)
    # Only texts that name a copyright pay for the search of such lines.
    out = F.when(
        out.contains("copyright") | out.contains("©"),
        F.regexp_replace(out, rf"(?m){COPYRIGHT}[^\n]*$", " "),
    ).otherwise(out)
    out = F.concat(F.lit(" "), F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    # Often a line of its own below the copyright.
    out = F.replace(out, F.lit(" all rights reserved "), F.lit(" "))
    for variant, standard in EQUIVALENT_SPELLINGS:
        out = F.replace(out, F.lit(f" {variant} "), F.lit(f" {standard} "))
    return F.trim(out)


def known_digests(spark: SparkSession, licenses=KNOWN_LICENSES) -> DataFrame:
    """One row per known licence: ``digest`` of its canonical text and ``license_id``.

    Every text must contain one of :data:`MARKS`, since other texts are not
    looked up.
    """
    for name, text in licenses:
        if not any(mark in text.lower() for mark in MARKS):
            raise ValueError(f"{name}: the text contains none of {MARKS}")
    rows = spark.createDataFrame(list(licenses), "license_id string, license_text string")
    digest = F.sha2(canonical(F.col("license_text")), 256)
    return rows.select(digest.alias("digest"), "license_id").dropDuplicates(["digest"])


def _marked(text: Column) -> Column:
    low = F.lower(text)
    return reduce(or_, [low.contains(mark) for mark in MARKS])


def _after_copyright(line: Column) -> Column:
    """The line itself or, if it states a copyright, what follows each of its sentences.

    A name may hold a full stop, so the end of the statement isn't known.
    """
    sentences = F.split(line, r"(?<=[.;,])\s+")
    rests = F.transform(
        sentences, lambda _, i: F.array_join(F.slice(sentences, i + 2, F.size(sentences)), " ")
    )
    return F.when(F.rlike(F.lower(line), F.lit(COPYRIGHT)), rests).otherwise(F.array(line))


def find_licenses(
    documents: DataFrame, known: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every known licence in ``documents``, as ``(doc_id, line_no, license_id)``.

    ``line_no`` is null when the whole text is the licence, else the line's
    number from 1.  Null and empty texts match nothing; equal lines are each
    reported.  ``known`` comes from :func:`known_digests`.
    """
    unit = F.struct(F.lit(None).cast("int").alias("line_no"), F.col(text).alias("unit"))
    lines = F.transform(
        F.split(F.col(text), "\n"), lambda line, i: F.struct((i + 1).alias("line_no"), line.alias("unit"))
    )
    # A text of one line is looked up once, as a whole.
    several = F.col(text).contains("\n")
    units = F.when(several, F.concat(F.array(unit), lines)).otherwise(F.array(unit))
    one_line = ~F.col("several") | F.col("u.line_no").isNotNull()
    parts = F.when(one_line, _after_copyright(F.col("u.unit"))).otherwise(F.array("u.unit"))
    return (
        documents.where(_marked(F.col(text)))
        .select(
            F.col(doc_id).alias("doc_id"),
            several.alias("several"),
            F.explode(F.filter(units, lambda u: _marked(u["unit"]))).alias("u"),
        )
        .select("doc_id", "u.line_no", F.explode(F.filter(parts, _marked)).alias("part"))
        .select("doc_id", "line_no", F.sha2(canonical(F.col("part")), 256).alias("digest"))
        .join(F.broadcast(known), "digest")
        .select("doc_id", "line_no", "license_id")
    )
