"""Quality rules: repetition and size limits, and distance from how a language normally looks.

Only DataFrame functions are used, and each text is judged inside its own row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.store import stored

SPACES = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
# Most characters are plain lower-case letters or white space; these classes tell the others apart.
CLASSES = {"upper": r"\p{Lu}", "other letter": r"[\p{L}\p{M}&&[^\p{Lu}]]", "digit": r"\p{N}", "symbol": SYMBOLS}
COMMON_WORDS = 12
LANGUAGES = 2000  # references for at most so many languages, those with most documents
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words
LEAST_CHARACTERS = 200  # characters without which the character classes say little
LEAST_COMPARED = 60  # words without which the common words say little
CLASS_LIMIT = 0.18
WORD_LIMIT = 0.4
PLACE_BITS = 26


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """The runs of anything but ASCII white space in ``text``, in order; none for null."""
    bare = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(bare != "", F.split(bare, SPACES)).otherwise(F.array().cast("array<string>"))


def repeated_lines(text: Column) -> Column:
    """How many lines that hold a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more among ``words``.

    Windows are sorted by a hash with their position in its last ``PLACE_BITS`` bits, so equal
    ones become neighbours; the words themselves then decide whether neighbours are equal.
    """
    def place(key: Column) -> Column:
        return key.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")

    def next_to(keys: Column, same: Callable[[Column, Column], Column]) -> Column:
        return F.filter(keys, lambda key, i: same(key, F.get(keys, i + 1)) | same(key, F.get(keys, i - 1)))

    def equal(key: Column, other: Column) -> Column:
        return F.slice(words, place(key) + 1, 3) == F.slice(words, place(other) + 1, 3)

    hashes = F.transform(F.slice(words, 3, F.greatest(F.size(words) - 2, F.lit(0))), lambda third, i: F.shiftrightunsigned(
        F.shiftleft(F.xxhash64(F.get(words, i), F.get(words, i + 1), third), PLACE_BITS), 1).bitwiseAND(
        F.lit(-1 << PLACE_BITS)).bitwiseOR(i.cast("long")))
    likely = let(F.sort_array(hashes), lambda keys: next_to(
        keys, lambda key, other: key.bitwiseXOR(other) < (1 << PLACE_BITS)))
    covered = F.flatten(F.transform(let(likely, lambda keys: next_to(keys, equal)),
                                    lambda key: F.array(place(key), place(key) + 1, place(key) + 2)))
    return F.size(F.array_distinct(covered)).cast("long")


def character_counts(text: Column) -> Column:
    """Counts of white space and plain lower-case letters, then of each of ``CLASSES``, then of all else in ``text``."""
    def counts(rest: Column) -> Column:
        found = [F.length(rest) - F.length(F.regexp_replace(rest, pattern, "")) for pattern in CLASSES.values()]
        return F.array(F.length(text) - F.length(rest), *found, F.length(rest) - sum(found[1:], found[0]))
    return let(F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", ""), counts)


def shares_of(counts: Column) -> Column:
    """Each count's share of the sum of ``counts``; all 0 where that is 0."""
    total = F.aggregate(counts, F.lit(0.0), lambda so_far, n: so_far + n)
    return let(total, lambda whole: F.transform(counts, lambda n: n / F.greatest(whole, F.lit(1.0))))


def divergence(one: Column, other: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares: 0 for equal ones, 1 for those without overlap."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    terms = F.zip_with(one, other, lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda so_far, t: so_far + t) / 2, F.lit(0.0)))


def common_words(docs: DataFrame) -> DataFrame:
    """Per ``lang``, its ``COMMON_WORDS`` most frequent words with a letter: ``words``, and ``word_shares``.

    The shares are theirs among all words of all documents in the language, then that of all other words.
    """
    counts = (docs.filter("lang is not null").select("lang", F.explode_outer(words_of(F.col("text"))).alias("word"))
              .groupBy("lang", "word").agg(F.count("word").alias("n"))
              .withColumn("weight", F.when(F.col("word").rlike(r"\p{L}"), F.col("n")).otherwise(0)))
    order = Window.partitionBy("lang").orderBy(F.desc("weight"), "word")
    top = (counts.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= COMMON_WORDS)
           .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "word", "n"))).alias("top")))
    rest = F.col("all") - F.aggregate("top.n", F.lit(0).cast("long"), lambda so_far, n: so_far + n)
    return (top.join(counts.groupBy("lang").agg(F.sum("n").alias("all")), "lang")
            .select("lang", F.col("top.word").alias("words"),
                    shares_of(F.concat("top.n", F.array(rest))).alias("word_shares"), "all"))


def as_array(languages: DataFrame) -> Column:
    """The rows of ``languages`` as one array, of at most the ``LANGUAGES`` with most words (``all``)."""
    most = languages.orderBy(F.desc("all"), "lang").limit(LANGUAGES)
    return most.agg(F.array_sort(F.collect_list(F.struct(*languages.columns)))).scalar()


def alike(languages: Column, lang: Column) -> Column:
    """The entry of ``languages`` for ``lang``, or all entries where it has none."""
    return let(F.filter(languages, lambda x: x["lang"] == lang), lambda own: F.when(F.size(own) > 0, own).otherwise(languages))


def word_distance(words: Column, language: Column) -> Column:
    """Distance between the common-word histogram of ``words`` and that of a language."""
    def distance(places: Column) -> Column:
        counts = F.transform(language["words"], lambda _, i: F.size(F.filter(places, lambda p: p == i + 1)))
        return divergence(shares_of(F.concat(counts, F.array(F.size(words) - F.size(places)))), language["word_shares"])
    return let(F.filter(F.transform(words, lambda w: F.array_position(language["words"], w)), lambda p: p > 0), distance)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Quality figures and a verdict for every row of ``docs`` (``doc_id, text, lang``).

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept, class_distance, word_distance``, one row per row. Texts with under
    ``LEAST_WORDS`` words or over ``MOST_REPEATED`` percent of repeated ones fail at once.
    The others are dropped when their character classes or common words are further than
    ``CLASS_LIMIT`` or ``WORD_LIMIT`` from those usual in their language: the median share of
    each class, and the words that all its documents use most. A distance is null, and drops nothing,
    where the text is too short for it or no document names its language. A text of no or an
    unknown ``lang`` is held against the nearest of all languages. Copies count as often as they
    occur, and a null text as empty; other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))

    def figures(words: Column, classes: Column) -> Column:
        far = F.array_min(F.transform(alike(F.col("languages"), F.col("lang")), lambda x: word_distance(words, x)))
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            classes[1 + list(CLASSES).index("symbol")].cast("long").alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"), repeated_words(words).alias("n_repeat_words"),
            shares_of(classes).alias("classes"), F.when(F.size(words) >= LEAST_COMPARED, far).alias("word_distance"),
            (F.length(text) >= LEAST_CHARACTERS).alias("long_enough"))

    judged = let(character_counts(text), lambda classes: let(words_of(text), lambda words: figures(words, classes)))
    rows = stored(docs.select("doc_id", "lang", "text").withColumn("languages", as_array(common_words(docs)))
                  .select("doc_id", "lang", judged.alias("judged")).select("doc_id", "lang", "judged.*"), "text_figures")
    usual = [F.percentile_approx(F.col("classes")[i], 0.5, 1000) for i in range(len(CLASSES) + 2)]
    looks = rows.filter("lang is not null and n_words > 0").groupBy("lang").agg(
        F.array(*usual).alias("usual"), F.sum("n_words").alias("all"))
    far = F.array_min(F.transform(alike(F.col("languages"), F.col("lang")), lambda x: divergence(F.col("classes"), x["usual"])))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    near = [F.coalesce(F.col(name) <= limit, F.lit(True))
            for name, limit in (("class_distance", CLASS_LIMIT), ("word_distance", WORD_LIMIT))]
    return (rows.withColumn("languages", as_array(looks)).withColumn("class_distance", F.when(F.col("long_enough"), far))
            .withColumn("base_failed", failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & near[0] & near[1]).alias("kept"), "class_distance", "word_distance"))
