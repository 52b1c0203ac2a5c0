"""I-Match document fingerprints over randomised lexicons.

The lexicon holds the terms whose share of documents lies in a band: neither
rare misspellings nor words that stand everywhere. Its size is bounded by the
band, not by the corpus: a document has some number of distinct terms on
average, and no more terms than that number over the lower share can reach it.

A fingerprint has one slot for each of several random subsets of the lexicon.
A slot is the hash of the document's sorted distinct terms that lie in the
subset, so it stays the same until one of these terms comes or goes. The lexicon
is dealt at random into 2, 4, 8, ... up to 128 parts, and some parts of each deal
are the subsets: the large ones tell close versions of short texts apart, the
small ones still agree when much of a long text has changed. A text without
lexicon terms, such as a short one or one in a rare language, is told apart by
all its terms. All steps are DataFrame functions.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casetrail.plans.storage import cut_lineage

#: Subsets that hold one term in 2, 4, 8, ... of the lexicon: 64 in all.
SUBSETS = (2, 4, 6, 8, 12, 16, 16)
SUBSET_BITS = [k + 1 for k, count in enumerate(SUBSETS) for _ in range(count)]
#: Low bits of a term's hash that stand behind the number of its subset.
TERM_BITS = 57
SLOT_DIGITS = 4
#: Lexicon terms that can share a place of the lookup table.
PLACE_TERMS = 4
#: Ids of one run that are put in order together.
RUN_IDS = 1024
#: Run starts up to this number are broadcast; more are joined by a shuffle.
BROADCAST_RUNS = 100_000


def _subset_numbers() -> Column:
    return F.sequence(F.lit(0), F.lit(len(SUBSET_BITS) - 1))


def distinct_terms(text: Column) -> Column:
    """64-bit hashes of the distinct words of a text, in lower case."""
    words = F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")
    return F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))


def banded_lexicon(docs: DataFrame, text_column: str, least_share: float, most_share: float) -> DataFrame:
    """(term) of the terms in the band; one document alone is no band, however few there are."""
    shares = docs.select(F.explode(distinct_terms(F.col(text_column))).alias("term")).groupBy("term").agg(F.count("*").alias("n"))
    n_docs = docs.count()
    return shares.where(F.col("n").between(max(2, least_share * n_docs), most_share * n_docs)).select("term")


class Lexicon:
    """A lexicon as a constant array of terms by place.

    A term stands in one of the few slots of its place, so looking it up takes
    the same time for every size of lexicon.
    """

    def __init__(self, lexicon: DataFrame):
        terms = [row["term"] for row in lexicon.collect()]
        self.places = 1024
        while True:
            by_place = defaultdict(list)
            for term in terms:
                by_place[term % self.places].append(term)
            if max(map(len, by_place.values()), default=0) <= PLACE_TERMS:
                break
            self.places *= 2
        slots = [term for place in range(self.places) for term in (by_place[place] + [0] * PLACE_TERMS)[:PLACE_TERMS]]
        self.terms = F.split(F.lit(",".join(map(str, slots))), ",").cast("array<bigint>")

    def holds(self, term: Column) -> Column:
        at = term.bitwiseAND(F.lit(self.places - 1)).cast("int") * PLACE_TERMS
        found = self.terms[at] == term
        for k in range(1, PLACE_TERMS):
            found = found | (self.terms[at + k] == term)
        return found


def _in_subsets(term: Column) -> Column:
    """The term once for each subset that holds it, as the number of the subset followed by the term's low bits."""
    low = F.greatest(term.bitwiseAND(F.lit((1 << TERM_BITS) - 1)), F.lit(1).cast("bigint"))
    found, deal = [], F.xxhash64(term)
    for level, (count, first) in enumerate(zip(SUBSETS, accumulate(SUBSETS, initial=0), strict=False), start=1):
        part = F.shiftrightunsigned(deal, 8 * level).bitwiseAND(F.lit((1 << level) - 1))
        found.append(F.when(part < count, F.shiftleft(part + first, TERM_BITS) + low))
    return F.array_compact(F.array(*found))


def fingerprint_slots(text: Column, lexicon: Lexicon) -> Column:
    """One number for each subset: a hash of the text's sorted distinct terms in it, or 0 if there are none.

    Only lexicon terms count, but all terms of a text that has none of these.
    """
    # A transform of one element, so that the lexicon is searched once.
    known = F.transform(
        F.array(F.filter(distinct_terms(text), lexicon.holds)),
        lambda found: F.when(F.size(found) > 0, found).otherwise(distinct_terms(text)),
    )[0]
    # The bare number of each subset sorts before its terms and so begins its slot.
    begins = F.split(F.lit(",".join(str(k << TERM_BITS) for k in range(len(SUBSET_BITS)))), ",").cast("array<bigint>")
    by_subset = F.sort_array(F.concat(begins, F.flatten(F.transform(known, _in_subsets))))
    nothing = F.lit(0).cast("bigint")

    def add(state: Column, term: Column) -> Column:
        begun = F.struct(F.concat(state["done"], F.array(state["slot"])).alias("done"), nothing.alias("slot"))
        return F.when(term.bitwiseAND(F.lit((1 << TERM_BITS) - 1)) == 0, begun).otherwise(
            F.struct(state["done"].alias("done"), F.xxhash64(state["slot"], term).alias("slot"))
        )

    start = F.struct(F.array().cast("array<bigint>").alias("done"), nothing.alias("slot"))
    # The first subset to begin puts the empty start in front of the slots.
    found = F.aggregate(
        by_subset, start, add, lambda s: F.slice(F.concat(s["done"], F.array(s["slot"])), 2, len(SUBSET_BITS))
    )
    return F.transform(found, lambda h: F.when(h == 0, 0).otherwise(F.pmod(h, F.lit(16**SLOT_DIGITS - 1)) + 1).cast("int"))


def as_digits(slots: Column) -> Column:
    """The slots of a fingerprint as one string of hex digits."""
    return F.array_join(F.transform(slots, lambda s: F.lower(F.lpad(F.hex(s), SLOT_DIGITS, "0"))), "")


def likeness(one: Column, other: Column) -> Column:
    """From 0 to 1, how far the slots of two fingerprints agree.

    Slots that are empty in both say nothing. The others count by how few terms
    their subset keeps, as a small subset changes least by chance. Equal
    fingerprints have likeness 1.
    """
    weights = F.array(*(F.lit(float(1 << bits)) for bits in SUBSET_BITS))

    def add(total: Column, k: Column) -> Column:
        a, b, weight = one[k], other[k], weights[k]
        return F.struct(
            (total["agree"] + F.when((a == b) & (a != 0), weight).otherwise(0.0)).alias("agree"),
            (total["used"] + F.when((a != 0) | (b != 0), weight).otherwise(0.0)).alias("used"),
        )

    start = F.struct(F.lit(0.0).alias("agree"), F.lit(0.0).alias("used"))
    share = F.aggregate(_subset_numbers(), start, add, lambda t: t["agree"] / F.nullif(t["used"], F.lit(0.0)))
    return F.when(one == other, 1.0).otherwise(F.coalesce(share, F.lit(0.0)))


def with_next(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(run, id, text, next_id, next_text): each row with the one that follows by id, the last with the first.

    Ids are put in order in runs of 1,024 numbers. Each run also gets the first
    row of the run after it.
    """
    rows = docs.select(
        F.col(id_column).cast("bigint").alias("id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    run = F.coalesce(F.floor(F.col("id") / RUN_IDS), F.lit((1 << 63) - 1))
    order = Window.orderBy("run")
    starts = rows.groupBy(run.alias("run")).agg(F.min("id").alias("start"))
    last = F.max("run").over(Window.partitionBy())
    starts = cut_lineage(
        starts.withColumn("guest_of", F.coalesce(F.lag("run").over(order), last)).select("start", "guest_of")
    )
    few = starts.count() <= BROADCAST_RUNS
    guests = F.broadcast(starts) if few else starts
    own = F.struct(run.alias("run"), F.lit(0).alias("guest"))
    guest = F.struct(F.col("guest_of").alias("run"), F.lit(1).alias("guest"))
    placed = (
        rows.join(guests, F.col("id").eqNullSafe(F.col("start")), "left")
        .withColumn("place", F.explode(F.when(F.col("guest_of").isNull(), F.array(own)).otherwise(F.array(own, guest))))
        .select("place.run", "place.guest", "id", "text")
    )
    following = Window.partitionBy("run").orderBy("guest", F.col("id").asc_nulls_last(), F.xxhash64("text"))
    return (
        placed.withColumn("next_id", F.lead("id").over(following))
        .withColumn("next_text", F.lead("text").over(following))
        .where("guest = 0")
        .drop("guest")
    )


def edit_robustness(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    least_share: float = 0.005,
    most_share: float = 0.3,
) -> DataFrame:
    """Fingerprints of texts and of their edited versions, and how alike they are.

    The edited version of a text has its last half replaced by as much of the
    start of the next document's text. Returns id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited (likeness to the edited
    version) and near_next (likeness to the next document). Null texts count as
    empty; only texts without words share the empty fingerprint. Rows
    that share an id are followed by one another. Other columns are not
    read, and an empty table gives no rows.
    """
    lexicon = Lexicon(banded_lexicon(docs, text_column, least_share, most_share))
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.char_length("text") - half), F.substring(F.col("next_text"), F.lit(1), half)
    )
    found = cut_lineage(
        with_next(docs, id_column, text_column)
        .withColumn("edited", edited)
        .select(
            "id",
            "next_id",
            F.char_length("text").cast("bigint").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            fingerprint_slots(F.col("text"), lexicon).alias("slots"),
            fingerprint_slots(F.col("edited"), lexicon).alias("edited_slots"),
        )
    )
    following = found.groupBy(F.col("id").alias("following_id")).agg(F.min("slots").alias("next_slots"))
    return found.join(following, F.col("next_id").eqNullSafe(F.col("following_id")), "left").select(
        F.col("id").alias(id_column),
        "n_chars",
        "edited_sha256",
        as_digits(F.col("slots")).alias("fingerprint"),
        as_digits(F.col("edited_slots")).alias("edited_fingerprint"),
        likeness(F.col("slots"), F.col("edited_slots")).alias("near_edited"),
        likeness(F.col("slots"), F.col("next_slots")).alias("near_next"),
    )
