"""Near-identical lines across documents by a segment-partition edit join.

Two lines within ``edits`` edits share at least one of the ``edits + 1``
segments of the shorter one, at a position that their lengths bound.  Lines are
therefore joined on (length, segment number, segment) with the few substrings
of the longer line that could hold it, and the pairs that remain are checked by
a bit-parallel automaton over the diagonals within ``edits`` of the main one.

In longer lines one word may also be changed for another, of any length.  Such
lines can form large families, so they are grouped, never paired: lines that share
half of their words are grouped by what is left when one word is masked.
All of it is DataFrame expressions.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakcast.llm.texts import WORD
from peakcast.session import cut_lineage

#: Frequent letters whose counts screen pairs before their texts are read.
LETTERS = "etaon"
#: Least characters and words of a line that is still the same with another word in it.
LONG_CHARS, LONG_WORDS = 30, 5
#: Hash slots that pick the lines whose texts are read: the most rows broadcast.
SLOTS = 1 << 20
#: Line numbers below this fit beside a doc_id in a place; rows without an id come last.
LINES, LAST = 1 << 32, Decimal(10 ** 30)


def place(doc_id: Column, line_no: Column) -> Column:
    """A number that orders lines by document, then line."""
    return (F.coalesce(doc_id.cast("decimal(20,0)") * F.lit(LINES), F.lit(LAST)) + line_no).cast("decimal(38,0)")


def document_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line, h, g``: lines that hold a word, and two hashes of each."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return lines.where(F.col("line").rlike(WORD)).select(
        "doc_id", "line_no", "line", F.xxhash64("line").alias("h"), F.hash("line").alias("g"))


def line_classes(lines: DataFrame, edits: int) -> DataFrame:
    """One row per distinct line: its first place, number of places and join keys.

    Texts stay where they are; equal lines meet as hashes and keys alone.  Each
    key has a column of its own, so that lines are combined by hash, not sorted.
    """
    index, probes = segment_keys(F.col("line"), F.col("size"), edits)
    # Computed once for all keys, as a column of an earlier step.
    read = lines.select("h", "g", place(F.col("doc_id"), F.col("line_no")).alias("first"), "line",
                        F.length("line").alias("size"), F.split("line", " ").alias("words"))
    keys = {"letters": letter_counts(F.col("line"), F.col("size")), **{f"index{i}": k for i, k in enumerate(index)},
            **{f"probe{i}": k for i, k in enumerate(probes)}, **word_keys(F.col("words"), F.col("size")),
            "odd": F.when(is_long(F.col("words"), F.col("size")), F.size("words") % 2)}
    keyed = read.select("h", "g", "first", "size", *(k.alias(name) for name, k in keys.items()))
    return keyed.groupBy("h", "g").agg(F.min("first").alias("first"), F.count("*").alias("places"),
                                       *(F.max(c).alias(c) for c in ("size", *keys)))


def is_long(words: Column, size: Column) -> Column:
    return (size >= LONG_CHARS) & (F.size(words) >= LONG_WORDS)


def word_keys(words: Column, size: Column) -> dict[str, Column]:
    """Hashed keys of the two halves of a long line's words; null for a shorter line."""
    count = F.size(words)
    half = F.floor(count / 2).cast("int")
    return {"half0": F.when(is_long(words, size), F.xxhash64(count, F.lit(0), F.slice(words, 1, half))),
            "half1": F.when(is_long(words, size), F.xxhash64(count, F.lit(1), F.slice(words, half + 1, count - half)))}


def one_word_changed(a: Column, b: Column) -> Column:
    """Whether two long lines differ in exactly one of as many words."""
    x, y = F.split(a, " "), F.split(b, " ")
    differ = F.size(F.filter(F.zip_with(x, y, lambda v, w: ~v.eqNullSafe(w)), lambda d: d))
    return is_long(x, F.length(a)) & is_long(y, F.length(b)) & (F.size(x) == F.size(y)) & (differ == 1)


def segment_keys(line: Column, size: Column, edits: int) -> tuple[list[Column], list[Column]]:
    """Hashed keys under which a line is indexed, and by which it probes.

    Of a line of length n (``size``) the last n mod (edits + 1) segments are one longer.
    A probe for a line d shorter tries segment i only where the edits before and
    after it can still add up to ``edits``.
    """
    parts = edits + 1

    def segment(length: Column, i: int) -> tuple[Column, Column]:
        short, longer = F.floor(length / parts), length % parts
        extra = F.greatest(F.lit(0), F.lit(i) - (F.lit(parts) - longer))
        return (i * short + extra + 1).cast("int"), (short + F.when(F.lit(i) >= parts - longer, 1).otherwise(0)).cast("int")

    def key(length: Column, i: int, start: Column, width: Column) -> Column:
        return F.xxhash64(length, F.lit(i), F.substring(line, start, width))

    index = [key(size, i, *segment(size, i)) for i in range(parts)]
    probes = []
    for shorter in range(edits + 1):
        length = size - shorter
        for i in range(parts):
            start, width = segment(length, i)
            for shift in range(-edits, edits + 1):
                if abs(shift) <= i and abs(shorter - shift) <= edits - i:
                    at = start + shift
                    inside = (at >= 1) & (at + width - 1 <= size)
                    probes.append(F.when(inside, key(length, i, at, width)))
    return index, probes


def letter_counts(line: Column, size: Column) -> Column:
    """Counts of the letters, modulo 256, in the bytes of one long."""
    counts = [F.shiftleft(((size - F.length(F.replace(line, F.lit(c)))) % 256).cast("long"), 8 * i)
              for i, c in enumerate(LETTERS)]
    return reduce(lambda a, b: a.bitwiseOR(b), counts)


def letters_allow(a: Column, b: Column, edits: int) -> Column:
    """False if the letter counts differ by more than ``edits`` edits can explain."""
    apart = F.lit(0)
    for i in range(len(LETTERS)):
        gap = F.abs(F.shiftright(a, 8 * i).bitwiseAND(F.lit(255)) - F.shiftright(b, 8 * i).bitwiseAND(F.lit(255)))
        apart = apart + F.least(gap, 256 - gap)
    return apart <= 2 * edits


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether two strings are at most ``edits`` edits apart.

    Level e holds a bit for each diagonal on which the part of ``a`` read so far
    can end with at most e edits.  A character moves all diagonals at once.
    """
    long = lambda n: F.lit(n).cast("long")
    first = [long(sum(1 << (edits + o) for o in range(e + 1))).alias(f"r{e}") for e in range(edits + 1)]
    band = long((1 << (2 * edits + 1)) - 1)

    def step(y: Column, state: Column, char: Column) -> Column:
        equal = long(0)
        for o in range(2 * edits + 1):
            same = F.get(y, state["i"] + (o - edits)).eqNullSafe(char)
            equal = equal.bitwiseOR(F.when(same, long(1 << o)).otherwise(long(0)))
        levels = [state["r0"].bitwiseAND(equal)]
        for e in range(1, edits + 1):
            before = state[f"r{e - 1}"]
            levels.append(state[f"r{e}"].bitwiseAND(equal).bitwiseOR(before).bitwiseOR(F.shiftright(before, 1))
                          .bitwiseOR(F.shiftleft(levels[-1], 1)).bitwiseAND(band))
        return F.struct(*(r.alias(f"r{e}") for e, r in enumerate(levels)), (state["i"] + 1).alias("i"))

    def check(y: Column) -> Column:
        x = F.split(a, "")
        last = F.aggregate(x, F.struct(*first, F.lit(0).alias("i")), lambda s, c: step(y, s, c), lambda s: s[f"r{edits}"])
        return F.call_function("shiftright", last, F.size(y) - F.size(x) + edits).bitwiseAND(long(1)) == 1

    # A lambda's argument is split once; an expression would be for every character.
    reached = F.transform(F.array(F.split(b, "")), check)[0]
    return F.when(F.abs(F.length(a) - F.length(b)) <= edits, reached).otherwise(False)


def key_array(classes: DataFrame, name: str) -> Column:
    """The distinct keys in the columns ``name0``, ``name1`` and so on."""
    return F.array_distinct(F.array_compact(F.array(*(c for c in classes.columns if c.startswith(name)))))


def near_pairs(classes: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """``h, g, to_h, to_g``: lines that share a segment and have about the same letters.

    One edit in a long line changes one word, which ``word_families`` finds, unless
    it makes or removes a space.  For one edit, long lines therefore meet only if
    one has an odd and the other an even number of words: the members of a large
    family, which share most segments, don't meet at all.
    """
    keyed = classes.where(F.col("size") >= max(min_chars, edits + 1))
    odd = F.lit(None) if edits > 1 else F.col("odd")
    every = F.array(F.lit(0)) if edits > 1 else F.array(F.lit(0), F.lit(1))
    side = lambda number: F.explode(F.when(odd.isNull(), every).otherwise(F.array(number))).alias("side")
    left = keyed.select("h", "g", "letters", key_array(classes, "probe").alias("keys"), side(1 - odd)) \
        .select("h", "g", "letters", "side", F.explode("keys").alias("key"))
    right = keyed.select("h", "g", "letters", key_array(classes, "index").alias("keys"), side(odd)) \
        .select(*(F.col(c).alias(f"to_{c}") for c in ("h", "g", "letters")), "side", F.explode("keys").alias("key"))
    return left.join(right, (left.key == right.key) & (left.side == right.side) & ((left.h != right.to_h) | (left.g != right.to_g))
                     & letters_allow(F.col("letters"), F.col("to_letters"), edits)).select("h", "g", "to_h", "to_g").distinct()


def sharing_words(classes: DataFrame) -> DataFrame:
    """``h, g`` of the long lines that have half of their words in common with another one."""
    halves = classes.select("h", "g", F.explode(key_array(classes, "half")).alias("key"))
    shared = halves.groupBy("key").agg(F.count("*").alias("lines")).where("lines > 1")
    return halves.join(shared, "key").select("h", "g").distinct()


def texts_of(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """``h, g, line, first`` of at least the lines whose hash ``h`` is wanted."""
    slots = wanted.select(F.pmod("h", F.lit(SLOTS)).alias("slot")).distinct()
    found = lines.join(F.broadcast(slots), F.pmod("h", F.lit(SLOTS)) == slots["slot"])
    return found.groupBy("h", "g").agg(F.first("line").alias("line"), F.min(place(F.col("doc_id"), F.col("line_no"))).alias("first"))


def near_lines(pairs: DataFrame, texts: DataFrame, edits: int = 1) -> DataFrame:
    """Links between the ``pairs`` that are at most ``edits`` edits apart, without those of ``word_families``.

    Columns ``h, g`` name the line whose first place is later, ``to_h, to_g`` the
    earlier one.
    """
    read = pairs.join(texts, ["h", "g"]).join(texts.toDF("to_h", "to_g", "to_line", "to_first"), ["to_h", "to_g"])
    links = read.where(within_edits(F.col("line"), F.col("to_line"), edits) & ~one_word_changed(F.col("line"), F.col("to_line")))
    one = F.struct("first", "h", "g")
    two = F.struct(F.col("to_first").alias("first"), F.col("to_h").alias("h"), F.col("to_g").alias("g"))
    ordered = links.select(F.greatest(one, two).alias("late"), F.least(one, two).alias("early")).distinct()
    return ordered.select("late.h", "late.g", F.col("early.h").alias("to_h"), F.col("early.g").alias("to_g"))


def word_families(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """``h, g, late, links`` of the wanted lines that differ from others in one word.

    Lines of a family are equal but for the word at one place.  A line is ``late``
    if it isn't the first of a family; ``links`` counts the other lines of all its
    families, of which no two share a line.
    """
    hashes = F.transform(F.split("line", " "), lambda word, i: F.xxhash64(word, i))
    hashed = wanted.join(texts, ["h", "g"]).select("h", "g", "first", hashes.alias("hashes"))
    whole = hashed.withColumn("whole", F.aggregate("hashes", F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x)))
    masked = whole.select("h", "g", "first", F.explode(F.transform(
        "hashes", lambda x, i: F.xxhash64(F.size("hashes"), i, F.col("whole").bitwiseXOR(x)))).alias("rest"))
    families = masked.groupBy("rest").agg(F.min("first").alias("oldest"), F.count("*").alias("lines")).where("lines > 1")
    return masked.join(families, "rest").groupBy("h", "g").agg(
        F.max(F.col("first") > F.col("oldest")).alias("late"), F.sum(F.col("lines") - 1).alias("links"))


def repeated_lines(docs: DataFrame, edits: int = 1, min_chars: int = 10) -> DataFrame:
    """``doc_id, repeats, links``: the numbers (from 0) of each document's repeated lines.

    A line repeats if an equal one, or one at most ``edits`` edits or in a long line
    one word away, has an earlier place by (doc_id, line number); ``links`` counts the
    different near lines of all the document's lines.  Lines with fewer than
    ``min_chars`` characters repeat only if equal: an edit makes another word of them.
    Only documents with either have a row.
    """
    lines = document_lines(docs)
    classes = cut_lineage(line_classes(lines, edits))
    pairs, sharing = cut_lineage(near_pairs(classes, edits, min_chars)), cut_lineage(sharing_words(classes))
    texts = cut_lineage(texts_of(lines, pairs.select("h").union(pairs.select("to_h")).union(sharing.select("h"))))
    links = near_lines(pairs, texts, edits)
    ends = links.select("h", "g", F.lit(True).alias("late"), F.lit(1).alias("links")).unionAll(links.select("to_h", "to_g", F.lit(False), F.lit(1)))
    near = ends.unionAll(word_families(sharing, texts)).withColumn("first", F.lit(None).cast("decimal(38,0)"))
    copied = classes.where("places > 1").select("h", "g", F.lit(False).alias("late"), F.lit(0).alias("links"), "first")
    # Written down, so that the join below may split the rows of a very common line.
    known = cut_lineage(near.unionAll(copied).groupBy("h", "g").agg(
        F.max("late").alias("late"), F.sum("links").alias("links"), F.max("first").alias("first")))
    again = F.col("late") | F.coalesce(place(F.col("doc_id"), F.col("line_no")) > F.col("first"), F.lit(False))
    found = lines.select("doc_id", "line_no", "h", "g").join(known, ["h", "g"]).select(
        "doc_id", "links", F.when(again, F.col("line_no")).alias("line_no"))
    return found.groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("repeats"), F.sum("links").alias("links"))


def line_report(docs: DataFrame, edits: int = 1, min_chars: int = 10) -> DataFrame:
    """``doc_id, n_lines, n_repeats, repeats, links`` for every row of ``docs``.

    ``n_lines`` counts lines that hold a word (null and empty texts: 0).
    """
    found = repeated_lines(docs, edits, min_chars).withColumnRenamed("doc_id", "_id")
    lines = F.size(F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)))
    counted = docs.select("doc_id", F.when(F.col("text").isNull(), 0).otherwise(lines).alias("n_lines"))
    repeats = F.coalesce("repeats", F.array().cast("array<int>"))
    return counted.join(found, counted["doc_id"].eqNullSafe(found["_id"]), "left").select(
        "doc_id", "n_lines", F.size(repeats).alias("n_repeats"), repeats.alias("repeats"),
        F.coalesce("links", F.lit(0)).alias("links"))


def drop_repeated_lines(docs: DataFrame, edits: int = 1, min_chars: int = 10) -> DataFrame:
    """``docs`` whose texts lost their repeated lines; every row and column stays.

    Lines without a word, and null texts, stay as they are.  Rows that share a
    doc_id count as one document, rows without one as another.
    """
    found = repeated_lines(docs, edits, min_chars).where(F.size("repeats") > 0)
    # The row goes along as one column, so that its names can't clash with those of ``found``.
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row.text")
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("repeats", i)), "\n")
    joined = rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left")
    return joined.select(*(F.when(F.col("repeats").isNull(), text).otherwise(kept).alias(c) if c == "text" else F.col("row")[c].alias(c)
                           for c in docs.columns))
