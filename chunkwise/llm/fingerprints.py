"""I-Match fingerprints: hashes of a document's mid-frequency terms.

Very common terms say nothing about a document and very rare ones are often
typing errors, so a lexicon keeps the terms within a band of inverse document
frequency. The lexicon is cut into randomised subsets. For each subset, the
document's distinct terms that belong to it are sorted and hashed; documents
that share most of their terms agree on most subsets.

Some documents have few terms or none within the band: short ones, and those of
a group of copies so large that all its terms are very common. So that they are
not taken for equal, all their terms are hashed too, into subsets of their own.

A term is in the band only if a minimum share of documents has it. The number
of such terms is therefore at most the mean number of distinct terms in a
document divided by that share, however large the corpus, which is what makes
the lexicon safe to broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Inverse document frequency, ln(documents / documents with the term), from and to.
IDF_BAND = (2.0, 7.0)
#: First bits of a term that say where the lexicon keeps it.
SHELF_BITS = 14
#: Randomised subsets in each group.
SUBSETS = 32
#: A subset of each group holds one in this many of the lexicon's terms; the thinner groups serve longer documents.
THINNING = (32, 256, 2048)
#: A text with at most this share of its distinct terms in the lexicon has all its terms hashed too. It holds for a copy
#: of a text without any such terms, too, if half of it was replaced.
MOSTLY_UNKNOWN = 0.5
#: Subsets with terms that a group needs for full weight in a comparison.
FULL_WEIGHT = 8


def distinct_terms(text: Column) -> Column:
    """Hashes of the distinct lower-case words of a text."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\s\p{Punct}]+"), lambda w: w != "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def _shelf(term: Column) -> Column:
    return F.shiftrightunsigned(term, 64 - SHELF_BITS).cast("int")


def band_lexicon(docs: DataFrame, text_col: str = "text", band: tuple[float, float] = IDF_BAND) -> Column:
    """The terms whose inverse document frequency lies within the band, as a scalar subquery for a column of its own.

    Its value is an array of shelves; a term stands on the shelf that its first
    bits number, so that looking it up takes a few steps.
    """
    total = docs.count()
    low, high = (total * math.exp(-x) for x in reversed(band))
    terms = (docs.select(F.explode(distinct_terms(F.col(text_col))).alias("term"))
             .groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df").between(low, high)))
    shelves = terms.groupBy(_shelf(F.col("term")).alias("shelf")).agg(F.collect_list("term").alias("terms"))
    every = docs.sparkSession.range(1 << SHELF_BITS).select(F.col("id").cast("int").alias("shelf")).join(shelves, "shelf", "left")
    ordered = F.array_sort(F.collect_list(F.struct("shelf", F.coalesce("terms", F.array().cast("array<bigint>")).alias("terms"))))
    return every.agg(F.transform(ordered, lambda x: x["terms"]).alias("shelves")).scalar()


def _subset_hashes(terms: Column, first_group: int = 0) -> Column:
    """A number for each subset that a document has terms of: the subset in the top byte, a hash in the rest.

    ``terms`` are sorted, so the hash depends on the set of terms alone. The
    groups of subsets are numbered from ``first_group``.
    """
    def placed(term: Column) -> Column:
        spots = [F.pmod(F.xxhash64(term, F.lit(g)), F.lit(one_in)) for g, one_in in enumerate(THINNING)]
        return F.array_compact(F.array(*[F.when(k < SUBSETS, F.struct((k + (first_group + g) * SUBSETS).alias("subset"), term.alias("term")))
                                         for g, k in enumerate(spots)]))

    def code(run: Column) -> Column:
        return F.shiftleft(run["subset"], 56).bitwiseOR(F.shiftrightunsigned(run["hash"], 8))

    def step(run: Column, x: Column) -> Column:
        same = run["subset"] == x["subset"]
        done = F.when(same | (run["subset"] < 0), run["done"]).otherwise(F.array_append(run["done"], code(run)))
        return F.struct(x["subset"].alias("subset"),
                        F.xxhash64(F.when(same, run["hash"]).otherwise(F.lit(0).cast("long")), x["term"]).alias("hash"), done.alias("done"))

    start = F.struct(F.lit(-1).cast("long").alias("subset"), F.lit(0).cast("long").alias("hash"),
                     F.array().cast("array<bigint>").alias("done"))
    return F.aggregate(F.array_sort(F.flatten(F.transform(terms, placed))), start, step,
                       lambda run: F.when(run["subset"] < 0, run["done"]).otherwise(F.array_append(run["done"], code(run))))


def fingerprint(text: Column, lexicon: Column) -> Column:
    """One number for each lexicon subset that the text has terms of.

    Texts with equal sets of terms have equal fingerprints. So have texts that
    differ only in terms outside the lexicon, if enough of their terms are in
    it; otherwise, numbers for subsets of all terms follow. Only a text without
    terms, such as a null or empty one, has an empty array.
    """
    def known(own: Column) -> Column:
        return F.filter(own, lambda t: F.array_contains(F.get(lexicon, _shelf(t)), t))

    def marks(terms: Column) -> Column:
        few = F.size(terms["known"]) <= F.size(terms["own"]) * MOSTLY_UNKNOWN
        return F.concat(_subset_hashes(terms["known"]),
                        _subset_hashes(F.when(few, terms["own"]).otherwise(F.array().cast("array<bigint>")), len(THINNING)))

    # one-element arrays, so that the terms are worked out once and not at each mention
    own = F.array(F.array_sort(distinct_terms(text)))
    return F.get(F.transform(F.transform(own, lambda t: F.struct(t.alias("own"), known(t).alias("known"))), marks), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1 for equal ones.

    Within a group, it is the share of subsets on which both agree, of those
    that either has terms of; the group that suits the documents best counts.
    """
    def share(group: int) -> Column:
        def subset(h: Column) -> Column:
            return F.shiftrightunsigned(h, 56)

        def of_group(h: Column) -> Column:
            return subset(h).between(group * SUBSETS, (group + 1) * SUBSETS - 1)

        agree = F.size(F.filter(F.array_intersect(a, b), of_group))
        either = F.size(F.array_distinct(F.transform(F.filter(F.concat(a, b), of_group), subset)))
        return agree / F.greatest(either, F.lit(FULL_WEIGHT))

    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(*[share(g) for g in range(2 * len(THINNING))]))
