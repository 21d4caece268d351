"""Recognise documents that are a known licence, whatever its layout, case or copyright holder.

Texts are brought to a canonical form and compared by digest, so a scan is one
pass of built-in functions and a hash join with the known digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.license_texts import license_wordings

#: Copyright notices at the start of a line, and lines that only reserve rights.  A notice says "copyright"
#: or gives a year after its sign, as "(c)" alone may number a clause.  It ends with its line, or where the
#: licence's own words begin on the same line; a longer line is no notice.
COPYRIGHT_LINE = (
    r"(?m)^[^a-z\n]*(?:(?:copyright\s*(?:\(c\)|©|[0-9<\[{]|by\b)|\(c\)\s*[0-9<\[{]|©)"
    r"[^\n]{0,160}?(?=$|\b(?:permission (?:is|to)|redistribution and|everyone is|licensed under)\b)"
    r"|all rights reserved[^a-z\n]*$)"
)

#: Letters in which equivalent spellings differ: licence and license, acknowledgement
#: and acknowledgment, favour and favor, analogue and analog, catalogue and catalog,
#: organisation and organization, programme and program, wilful and willful,
#: fulfil and fulfill, sub license and sublicense, non infringement and noninfringement,
#: per cent and percent, http and https, owner and holder.
EQUIVALENT_LETTERS = (
    r"(?<=licen)[cs](?=e)|(?<=acknowledg)e(?=ment)|(?<=\bfavo)u(?=r)|(?<=log)ue\b|(?<=[a-z]i)[sz](?=e\b|ed\b|es\b|ing\b|ation)"
    r"|(?<=\bprogram)me\b|(?<=\bwil)l(?=ful)|(?<=\bfulfil)l\b|(?<=\bsub) (?=licen)|(?<=\bnon) (?=infring)|(?<=\bper) (?=cent\b)"
    r"|(?<=\bhttp)s\b|(?<=\bcopyright )(?:owner|holder)"
)


def canonical_text(text: Column) -> Column:
    """Lower-case words with one space between them, without copyright lines and spelling variants."""
    lines = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    words = F.trim(F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(words, EQUIVALENT_LETTERS, "")


def scan_licenses(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """(doc_id, digest, license_id) for every row of ``documents`` (doc_id, text).

    ``licenses`` has license_id and text.  license_id is NULL where the whole text is no
    known licence; of licences with the same canonical text the smallest id
    counts.  NULL texts and texts without words have no digest and match nothing.
    """
    def digested(rows: DataFrame, name: str) -> DataFrame:
        text = canonical_text(F.col("text"))
        return rows.select(name, F.when(text != "", F.sha2(text, 256)).alias("digest"))

    known = digested(licenses, "license_id").where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("license_id").alias("license_id"))
    return digested(documents, "doc_id").join(known, "digest", "left").select("doc_id", "digest", "license_id")


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licence texts that come with the library, as ``scan_licenses`` takes them."""
    return spark.createDataFrame(license_wordings(), "license_id string, text string")
