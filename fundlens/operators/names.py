"""Issuers whose names differ only by spelling.

Comparing each name with all others would be quadratic. Names within a few edits of each
other share most of their letter triples, so the rarest ones of each name are indexed: a
name with ``d`` edits loses at most ``3 d`` of its triples, hence two such names always share
one of their ``3 d + 1`` rarest, at places that the edits can explain. Pairs that meet there
and have much the same pairs of letters are proposed, and the edit distance decides. No match
is missed.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.session import materialize

# Edits that a name may have for each of its characters, at the default threshold.
THRESHOLD = 0.85
# Meetings of names at a triple that a task looks at, on average.
TASK_MEETINGS = 5_000_000


def _marked_letters() -> dict[str, str]:
    """Lower-case letters with marks, and the plain letter of each."""
    letters = {}
    for code in range(0x80, 0x10000):
        char = chr(code)
        plain = "".join(c for c in unicodedata.normalize("NFD", char) if not unicodedata.combining(c))
        if char.isalpha() and len(plain) == 1 and plain != char and char == char.lower():
            letters[char] = plain
    return letters


def comparable_name(name: Column) -> Column:
    """A name in lower case, without marks on letters, and with single blanks between words."""
    letters = _marked_letters()
    plain = F.translate(F.regexp_replace(F.lower(name), r"\p{Mn}+", ""), "".join(letters), "".join(letters.values()))
    return F.regexp_replace(F.regexp_replace(plain, r"(?U)\s+", " "), "^ | $", "")


def _edits(length: Column, threshold: float) -> Column:
    """Edits that a pair may have whose longer name has this length."""
    return F.floor(length * (1 - threshold) + 1e-9).cast("int")


def _letter_pairs(name: Column, length: Column) -> Column:
    """The neighbouring letters that occur in a name, hashed to the bits of a long."""
    at = F.sequence(F.lit(1), F.greatest(length - 1, F.lit(1)))
    bits = F.transform(at, lambda i: F.pmod(F.hash(F.substring(name, i, F.lit(2))), F.lit(64)))
    one = F.lit(1).cast("long")
    return F.aggregate(
        bits, F.lit(0).cast("long"), lambda found, bit: found.bitwiseOR(F.call_function("shiftleft", one, bit))
    )


def issuer_name_matches(t, threshold: float = THRESHOLD) -> DataFrame:
    """Pairs of issuers whose names are alike to ``threshold`` or more.

    Similarity is 1 less the edit distance over the length of the longer name; case, marks
    on letters and outer white space don't matter. Empty names match nothing. ``threshold``
    must be above two thirds, or names too short for common triples could match.
    """
    if threshold <= 2 / 3:
        raise ValueError("the threshold must be above two thirds")
    names = materialize(
        t.issuers.select("issuer_id", "issuer_name", comparable_name(F.col("issuer_name")).alias("name"))
        .where("name != ''").withColumn("length", F.length("name"))
    )
    # Equal names are alike as a whole, so only distinct ones are compared letter by letter.
    distinct = names.select("name", "length").distinct()
    # Two blanks around a name give short ones triples as well.
    padded = F.concat(F.lit("\x01\x01"), "name", F.lit("\x02\x02"))
    triples = distinct.withColumn("padded", padded).select(
        "name", "length",
        F.posexplode(F.expr("transform(sequence(1, length + 2), i -> substring(padded, i, 3))")).alias("place", "triple"),
    )
    counts = triples.groupBy("triple").agg(F.count("*").alias("times"))
    # The longer name of a pair may be longer than this one, and have more edits.
    most = _edits(F.ceil(F.col("length") / threshold), threshold)
    rarest = materialize(
        triples.join(counts, "triple")
        .groupBy("name", "length")
        .agg(F.array_sort(F.collect_list(F.struct("times", "triple", "place"))).alias("triples"))
        .withColumn("most", most)
        .withColumn("letters", _letter_pairs(F.col("name"), F.col("length")))
        .select("name", "length", "letters", "most", F.explode(F.slice("triples", 1, 3 * F.col("most") + 1)).alias("t"))
        .select("name", "length", "letters", "most", "t.triple", "t.place")
    )
    # Names that meet also have nearly the same length, which splits frequent triples.
    meeting = ["triple", "length_b"]
    right = rarest.select(
        "triple", F.col("length").alias("length_b"), F.col("name").alias("name_b"),
        F.col("place").alias("place_b"), F.col("letters").alias("letters_b"),
    )
    left = rarest.select(
        "triple", F.explode(F.expr("sequence(length, length + most)")).alias("length_b"), F.col("name").alias("name_a"),
        F.col("place").alias("place_a"), F.col("letters").alias("letters_a"), F.col("length").alias("length_a"),
    )
    # The work lies in the meetings, not in the size of the index, so they set the number of tasks.
    meetings = (
        left.groupBy(*meeting).agg(F.count("*").alias("a"))
        .join(right.groupBy(*meeting).agg(F.count("*").alias("b")), meeting)
        .agg(F.sum(F.col("a") * F.col("b"))).first()[0] or 0
    )
    tasks = 1 + meetings // TASK_MEETINGS
    allowed = _edits(F.col("length_b"), threshold)
    # Each side of a common triple needs as many edits as its lengths differ.
    moved = F.col("place_b") - F.col("place_a")
    least = F.abs(moved) + F.abs(F.col("length_b") - F.col("length_a") - moved)
    alike = (
        left.repartition(tasks, *meeting).join(right.repartition(tasks, *meeting), meeting)
        .where((F.col("length_a") < F.col("length_b")) | (F.col("name_a") < F.col("name_b")))
        .where(least <= allowed)
        # An edit removes two pairs of letters at most, and adds two.
        .where(F.bit_count(F.col("letters_a").bitwiseXOR(F.col("letters_b"))) <= 4 * allowed)
        # Beyond its limit the distance is -1, which is found much faster.
        .where(F.call_function("levenshtein", "name_a", "name_b", allowed) >= 0)
        .select("name_a", "name_b").distinct()
        .withColumn("distance", F.levenshtein("name_a", "name_b"))
    )
    alike = alike.union(distinct.select("name", "name", F.lit(0)))
    a = names.select(F.col("name").alias("name_a"), F.struct("issuer_id", "issuer_name", "length").alias("a"))
    b = names.select(F.col("name").alias("name_b"), F.struct("issuer_id", "issuer_name", "length").alias("b"))
    pairs = alike.join(a, "name_a").join(b, "name_b").where(
        (F.col("name_a") != F.col("name_b")) & (F.col("a.issuer_id") != F.col("b.issuer_id"))
        | (F.col("name_a") == F.col("name_b")) & (F.col("a.issuer_id") < F.col("b.issuer_id"))
    )
    first, second = F.least("a", "b"), F.greatest("a", "b")
    return pairs.select(
        first["issuer_id"].alias("issuer_a"), second["issuer_id"].alias("issuer_b"),
        first["issuer_name"].alias("issuer_name_a"), second["issuer_name"].alias("issuer_name_b"), "distance",
        (1 - F.col("distance") / F.greatest("a.length", "b.length")).alias("similarity"),
    )
