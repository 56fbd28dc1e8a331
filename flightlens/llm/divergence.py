"""Quality rules by how far a text's characters and words lie from those usual in its language."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
#: Kinds of characters, counted one after another in what the kinds before have left of a text.
KINDS = {"lower": r"\p{Ll}+", "spaces": r"\s+", "upper": r"\p{Lu}+", "letters": r"[\p{L}\p{M}]+",
         "digits": r"\p{N}+", "stops": r"[.,;:'’\"()-]+", "calls": "[!?¡¿]+"}
#: Shares are added up as whole numbers of this unit, so that sums don't depend on their order.
UNIT = 10**9


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Words that stand in a window of three that the array holds twice or more.

    Each window becomes one number, a hash above its place, so that sorting brings equal
    windows together.
    """
    last = F.size(words).cast("long") - 3
    # All ones below the bits of the hash; -1 shifted by the leading zeros of the last place.
    places = F.call_function("shiftrightunsigned", F.lit(-1).cast("long"), F.lit(64) - F.length(F.bin(last)))
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def window(h: Column, i: Column) -> Column:
        return F.xxhash64(F.get(h, i), F.get(h, i + 1), F.get(h, i + 2))

    def coded(h: Column, low: Column) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), last), lambda i: window(
            h, i).bitwiseOR(low).bitwiseXOR(low).bitwiseOR(i))

    def again(h: Column, codes: Column, low: Column) -> Column:
        """Places of the windows whose code stands next to that of an equal one."""
        def same(c: Column, near: Column) -> Column:
            return ((c.bitwiseOR(low) == near.bitwiseOR(low))
                    & (window(h, c.bitwiseAND(low)) == window(h, near.bitwiseAND(low))))

        found = F.filter(codes, lambda c, i: same(c, F.get(codes, i - 1)) | same(c, F.get(codes, i + 1)))
        return F.transform(found, lambda c: c.bitwiseAND(low))

    covered = let(places, lambda low: let(
        let(hashes, lambda h: let(F.sort_array(coded(h, low)), lambda codes: again(h, codes, low))),
        lambda p: F.size(F.array_distinct(F.concat(
            p, F.transform(p, lambda i: i + 1), F.transform(p, lambda i: i + 2))))))
    return F.when(F.size(words) > 3, covered).otherwise(0).cast("long")


def measured(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, the words, the base measures and the counts of each kind of character."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = (documents.select(F.col("doc_id").cast("long"), "lang", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("words", F.array_remove(F.split("text", SPACES), ""))
            .withColumn("left_0", F.col("text")))
    for i, kind in enumerate(KINDS.values()):
        rows = rows.withColumn(f"left_{i + 1}", F.regexp_replace(f"left_{i}", kind, ""))
    last = len(KINDS)
    return rows.select(
        "doc_id", "lang", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.array(*(F.length(f"left_{i}") - F.length(f"left_{i + 1}") for i in range(last)),
                F.length(f"left_{last}")).alias("kinds"))


def in_units(count: Column, total: Column) -> Column:
    return F.floor(count * F.lit(float(UNIT)) / total)


def language_references(documents: DataFrame, fewest: int, language_share: float, word_share: float) -> DataFrame:
    """What is usual in each language: ``kinds``, the mean share of each kind of character, and
    ``common`` and ``shares``, the words whose mean share is ``word_share`` or more.

    Each document of at least ``fewest`` words weighs the same.  Languages with less than
    ``language_share`` of these have no reference.  Both shares bound the table: it has at most
    ``1 / language_share`` rows of at most ``1 / word_share`` words.
    """
    kinds = range(len(KINDS) + 1)
    texts = measured(documents).where(F.col("lang").isNotNull() & (F.col("n_words") >= fewest))
    total = F.aggregate("kinds", F.lit(0), lambda a, b: a + b)
    by_kind = (texts.select("lang", "kinds", total.alias("total")).groupBy("lang")
               .agg(F.count("*").alias("texts"), *(F.sum(in_units(F.col("kinds")[i], F.col("total"))).alias(f"kind_{i}") for i in kinds)))
    everything = by_kind.agg(F.sum("texts").alias("all_texts"))
    by_kind = (by_kind.join(F.broadcast(everything), F.col("texts") >= F.col("all_texts") * language_share)
               .select("lang", "texts", F.array(*(F.col(f"kind_{i}") / F.col("texts") / UNIT for i in kinds)).alias("usual_kinds")))
    words = (texts.select("lang", F.explode("words").alias("word"), in_units(F.lit(1), F.col("n_words")).alias("part"))
             .groupBy("lang", F.lower("word").alias("word")).agg(F.sum("part").alias("part"))
             .join(F.broadcast(by_kind), "lang")
             .withColumn("share", F.col("part") / F.col("texts") / UNIT)
             .where((F.col("share") >= word_share) & F.col("word").rlike(r"\p{L}"))
             .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("word", "share"))).alias("common")))
    return by_kind.join(words, "lang", "left").select(
        "lang", "usual_kinds", F.coalesce("common.word", F.array().cast("array<string>")).alias("common"),
        F.coalesce("common.share", F.array().cast("array<double>")).alias("usual_words"))


def distance(one: Column, other: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, from 0 (equal) to 1 (nothing in common)."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(one, other, lambda a, b: part(a, b) + part(b, a))
    total = F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)
    # Rounding can take the sum of equal shares below 0.
    return F.sqrt(F.when(total > 0, total / 2).when(total <= 0, 0.0))


def with_rest(shares: Column) -> Column:
    """The shares, and what they leave of 1."""
    return F.concat(shares, F.array(F.greatest(F.aggregate(shares, F.lit(1.0), lambda a, b: a - b), F.lit(0.0))))


def quality_rules(documents: DataFrame, fewest: int = 50, most_repeated: int = 50, kinds_apart: float = 0.25,
                  words_apart: float = 0.24, fewest_compared: int = 100, language_share: float = 0.001,
                  word_share: float = 0.005) -> DataFrame:
    """Keep the texts whose characters and words are spread as is usual in their language.

    A text fails outright with fewer than ``fewest`` words, or with over ``most_repeated`` percent
    of them in repeated windows of three.  Of the others, the shares of eight kinds of characters
    must lie within ``kinds_apart`` of the language's (Jensen-Shannon distance, 0 to 1), and from
    ``fewest_compared`` words on, the shares of its common words within ``words_apart``.  What is
    usual is worked out from all ``documents``, see ``language_references``.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept``, and the distances
    ``kinds_distance`` and ``words_distance``.  A null or empty text has no words and fails.  A text
    whose language is null or too rare for a reference has null distances; only the first two rules
    hold for it.  Repeated rows are judged alike.  Other columns of the input are ignored.
    """
    usual = language_references(documents, fewest, language_share, word_share)
    rows = measured(documents).join(F.broadcast(usual), "lang", "left")
    known = F.array_remove(F.transform("words", lambda w: F.array_position("common", F.lower(w))), 0)
    rows = rows.withColumn("known", known)
    kinds = let(F.aggregate("kinds", F.lit(0), lambda a, b: a + b),
                lambda total: F.transform("kinds", lambda n: F.try_divide(n, total)))
    words = F.transform("common", lambda _, i: (F.size("known") - F.size(F.array_remove("known", i + 1))) / F.col("n_words"))
    failed = (F.col("n_words") < fewest) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    compared = F.col("n_words") >= fewest
    return (rows.withColumn("base_failed", failed)
            .withColumn("kinds_distance", F.when(compared, distance(kinds, F.col("usual_kinds"))))
            .withColumn("words_distance", F.when(F.col("n_words") >= fewest_compared, distance(
                with_rest(words), with_rest(F.col("usual_words")))))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & (F.coalesce("kinds_distance", F.lit(0.0)) <= kinds_apart)
                     & (F.coalesce("words_distance", F.lit(0.0)) <= words_apart)).alias("kept"),
                    "kinds_distance", "words_distance"))
