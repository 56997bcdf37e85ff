"""Groups spelling variants of a corpus: words that differ in one character.

Two such words share most of their grams, short strings cut out at each position.
Grams have variable length: one that many words hold grows until few hold it, so
the list of words behind a gram stays short. One edit touches only the grams that
cover it; from the largest number of grams over any character follows how many of
a word's lists have to be merged to meet every word near it.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.intermediate import stored

LETTER_RUNS = r"[A-Za-zÀ-ÿ]+"
# Lengths that a gram can take. It grows while more than LONG_LIST words hold it.
GRAM_LENGTHS = (3, 4, 5, 6, 8, 10, 12)
LONG_LIST = 24
# Closes every word; no letter.
END = "$"


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Words of all texts (``word``, ``n``) with at least so many letters and occurrences.

    A word is a run of Latin letters with A to Z in lower case. Null and empty
    texts have none. Other columns are not read.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(LETTER_RUNS), F.lit(0)))
                       .alias("run")).where(F.length("run") >= min_length)
    # Few distinct runs are left to change once they are counted.
    lower = F.translate("run", ascii_uppercase, ascii_lowercase)
    return (runs.groupBy("run").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(lower.alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def _cut_grams(words: DataFrame) -> DataFrame:
    """The gram at every position of every word: ``id``, ``longer``, ``at``, ``gram``, ``held_by``.

    Near words differ in length by one at most. Each word is cut twice, for its
    comparison with words up to its own length and with ``longer`` ones, as the
    shorter of two words limits the length of their grams. ``held_by`` is 0 for a
    gram that few words hold.
    """
    longest = GRAM_LENGTHS[-1]
    closed = F.concat("word", F.lit(END))
    growing = words.select(
        "id", F.explode(F.array("size", F.col("size") + 1)).alias("longer"), closed.alias("closed"),
        "size").select(
        "id", "longer", F.posexplode(F.transform(
            F.sequence(F.lit(1), "size"), lambda at: F.substr("closed", at, F.lit(longest)))).alias("at", "rest"))
    finished = []
    for length, following in zip(GRAM_LENGTHS, (*GRAM_LENGTHS[1:], None)):
        cut = growing.withColumn("gram", F.substring("rest", 1, length))
        common = stored(cut.groupBy("longer", "gram").agg(F.count(F.lit(1)).alias("held_by"))
                        .where(F.col("held_by") > LONG_LIST), "common-grams")
        cut = stored(cut.join(common, ["longer", "gram"], "left"), "grams")
        grows = F.lit(False) if following is None else (
            F.col("held_by").isNotNull() & (F.length("rest") > length)
            & (F.col("longer") - 2 >= following))
        finished.append(cut.where(~grows).select(
            "id", "longer", "at", "gram", F.coalesce("held_by", F.lit(0)).alias("held_by")))
        growing = cut.where(grows).select("id", "longer", "at", "rest")
        if following is None or not growing.head(1):
            break
    return reduce(DataFrame.unionByName, finished)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of words that one inserted, deleted or replaced character separates.

    ``words`` holds distinct words (``word``) of at least four characters, none of
    them ``$``; each pair comes once.
    """
    numbered = stored(words.select("word", F.char_length("word").alias("size"))
                      .withColumn("id", F.monotonically_increasing_id()), "words")
    if numbered.where("size < 4").head(1):
        raise ValueError("words of fewer than four characters share no gram with their neighbours")
    # Grams of a word in the order of their positions. Those over a character start
    # at most one gram length before it.
    grams = _cut_grams(numbered).groupBy("id", "longer").agg(F.sort_array(F.collect_list(
        F.struct("at", "held_by", "gram"))).alias("grams"))
    reach = GRAM_LENGTHS[-1]
    covering = F.transform("grams", lambda g: F.size(F.filter(
        F.slice("grams", F.greatest(F.lit(1), g.at + 2 - reach), F.least(F.lit(reach), g.at + 1)),
        lambda other: other.at + F.length(other.gram) > g.at)))
    touched = F.array_max(covering)
    rarest = F.array_sort(F.transform("grams", lambda g: F.struct(g.held_by, g.gram)))
    lists = grams.select("id", "longer", F.explode(F.array_distinct(F.slice(
        rarest, F.lit(1), touched + 1))).alias("entry")).select("id", "longer", "entry.gram")
    # One edit leaves the first or the last half of both words alone.
    half = F.floor((F.col("longer") - 1) / 2).cast("int")
    index = stored(lists.join(numbered, "id").select(
        "longer", "gram", "word", "size", F.substr("word", F.lit(1), half).alias("head"),
        F.substr("word", F.col("size") - half + 1, half).alias("tail")), "gram-lists")

    one, other = index.alias("one"), index.alias("other")
    near = ((F.col("one.longer") == F.col("other.longer")) & (F.col("one.gram") == F.col("other.gram"))
            & (F.col("one.word") < F.col("other.word"))
            & (F.greatest("one.size", "other.size") == F.col("one.longer"))
            & ((F.col("one.head") == F.col("other.head")) | (F.col("one.tail") == F.col("other.tail")))
            & (F.levenshtein("one.word", "other.word", 1) == 1))
    return one.join(other, near).select(F.col("one.word").alias("a"), F.col("other.word").alias("b")).distinct()


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """The accepted form of every word.

    ``words`` holds distinct words (``word``) with their counts (``n``). Returns
    ``word``, ``form`` (its commonest near word, the first in code-point order of
    several, if that is at least ``ratio`` times as common; else null), ``root``
    (where following forms ends; the word itself without a form), ``n``,
    ``n_near`` (near words) and ``form_n`` (the form's count).
    """
    if ratio < 2:
        raise ValueError("forms have to be at least twice as common, so that they lead to an end")
    words = stored(words.select("word", "n"), "word-counts")
    pairs = stored(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near")).unionByName(
        pairs.select(F.col("b").alias("word"), F.col("a").alias("near")))
    counted = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = both.join(counted, "near").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    near_n = -F.col("best.rank")
    accepted = (near_n >= ratio * F.col("n")) & (near_n > F.col("n"))
    judged = stored(words.join(best, "word", "left").select(
        "word", F.when(accepted, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(accepted, near_n).alias("form_n")), "forms")
    return judged.join(_roots(judged), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(judged: DataFrame) -> DataFrame:
    """The last of the forms that follow each word with a form; every pass doubles the step."""
    roots = stored(judged.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = stored(roots.join(onward, "root", "left").select("word", "root", "further"), "roots")
        if not further.where("further IS NOT NULL").head(1):
            return roots
        roots = further.select("word", F.coalesce("further", "root").alias("root"))
