"""Merkle trees over the sections, paragraphs and sentences of a text, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Where a text is cut.  Each cut keeps all characters, so equal roots mean equal texts.
SECTION_END = r"(?<=\n\s{0,8}\n)(?=\S)"
PARAGRAPH_END = r"(?<=\n)(?=[^\n])"
SENTENCE_END = r"(?<=[.!?。] )"


def merkle_tree(text: Column) -> Column:
    """struct(root, sections): sections are arrays of (hash, paragraphs), these of (hash, sentence hashes).

    A sentence's hash covers its characters, every other hash those below it, and the root, a SHA-256 in hex, all
    sections.  A null text counts as empty.
    """
    def paragraph(part: Column) -> Column:
        sentences = F.transform(F.split(part, SENTENCE_END), lambda s: F.xxhash64(s))
        return F.struct(F.xxhash64(sentences).alias("hash"), sentences.alias("sentences"))

    def section(part: Column) -> Column:
        return F.transform(F.split(part, PARAGRAPH_END), paragraph)

    def hashed(paragraphs: Column) -> Column:
        return F.struct(F.xxhash64(F.transform(paragraphs, lambda p: p["hash"])).alias("hash"),
                        paragraphs.alias("paragraphs"))

    sections = F.transform(F.transform(F.split(F.coalesce(text, F.lit("")), SECTION_END), section), hashed)
    return F.struct(root_of(sections).alias("root"), sections.alias("sections"))


def root_of(sections: Column) -> Column:
    return F.sha2(F.array_join(F.transform(sections, lambda s: F.hex(s["hash"])), " "), 256)


def leaves(tree: Column) -> Column:
    """Hashes of all sentences, in order."""
    return F.flatten(F.transform(tree["sections"], lambda s: F.flatten(
        F.transform(s["paragraphs"], lambda p: p["sentences"]))))


def likeness(one: Column, other: Column) -> Column:
    """Share of sentences that two lists of ``leaves`` have in common, from 0 to 1, wherever they stand."""
    shared, sizes = F.size(F.array_intersect(one, other)), F.size(F.array_distinct(one)) + F.size(F.array_distinct(other))
    return F.when(sizes == 0, 1.0).otherwise(2.0 * shared / F.greatest(sizes, F.lit(1)))


def edited_paragraphs(one: Column, other: Column) -> Column:
    """(section, paragraph), from 0, of the paragraphs where two trees differ; equal branches are not descended."""
    def of_section(pair: Column, number: Column) -> Column:
        a, b = pair["0"]["paragraphs"], pair["1"]["paragraphs"]
        a, b = F.coalesce(a, F.slice(b, 1, 0)), F.coalesce(b, F.slice(a, 1, 0))
        marks = F.transform(F.arrays_zip(a.alias("0"), b.alias("1")), lambda p, k: F.struct(
            number.alias("section"), k.alias("paragraph"), p["0"]["hash"].eqNullSafe(p["1"]["hash"]).alias("same")))
        return F.when(pair["0"]["hash"].eqNullSafe(pair["1"]["hash"]), F.slice(marks, 1, 0)).otherwise(marks)

    pairs = F.arrays_zip(one["sections"].alias("0"), other["sections"].alias("1"))
    found = F.filter(F.flatten(F.transform(pairs, of_section)), lambda m: ~m["same"])
    return F.transform(found, lambda m: F.struct(m["section"].alias("section"), m["paragraph"].alias("paragraph")))
