"""Quality rules: plain text statistics and a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed n-grams are counted, one from documents that people trust and one from
all documents. The mean of log(trusted / all) over a document's n-grams says how much more it looks
like the trusted ones than like the corpus, whatever its length. Documents below a fixed threshold
are rejected, so the same text always gets the same verdict from the same model.

An n-gram is a pair of neighbouring word endings: endings carry grammar, shouting, stray symbols and
markup, and are seen often enough to be counted even where most words are rare.

Insults stand in otherwise normal sentences, so endings don't show them. Single words are therefore
counted too, each by its beginning, in which the forms of a word agree. Only words that trusted texts
clearly avoid add to this second score: ordinary words, however many, can't make up for them.

Everything is built from SQL functions. Arrays of a document's words stay in its row; ``_let``
evaluates one once and hands it to the expressions that need it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.frames import WHITE_SPACE, stored

#: Buckets of hashed n-grams of either kind (512 KB of log ratios each).
BUCKETS = 1 << 16
#: Characters that count as symbols.
SYMBOLS = r"[#*$%&|<>]"
_ENDING = 3
#: Characters in which the forms of a word agree, and marks that don't belong to a word.
_BEGINNING, _MARKS = 5, ".,;:!?\"'()"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for NULL."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(WHITE_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def _ngrams(found: Column) -> Column:
    """The bucket of each pair of neighbouring word endings; the last word stands alone."""
    def bucket(word: Column, place: Column) -> Column:
        pair = F.xxhash64(F.substring(word, -_ENDING, _ENDING), F.substring(F.get(found, place + 1), -_ENDING, _ENDING))
        return F.pmod(pair, F.lit(BUCKETS)).cast("int")

    return F.transform(found, bucket)


def _beginnings(found: Column) -> Column:
    """The bucket of each word's beginning, behind those of the n-grams."""
    def bucket(word: Column) -> Column:
        start = F.substring(F.lower(F.trim(word, F.lit(_MARKS))), 1, _BEGINNING)
        return (F.pmod(F.xxhash64(start), F.lit(BUCKETS)) + BUCKETS).cast("int")

    return F.transform(found, bucket)


def _repeated_words(found: Column) -> Column:
    """Words that lie in a window of three words found twice or more."""
    def window(word: Column, place: Column) -> Column:
        return F.xxhash64(word, F.get(found, place + 1), F.get(found, place + 2))

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _let(placed, lambda s: _let(F.sort_array(F.transform(
            F.filter(s, lambda x, k: F.coalesce((F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]),
                                                F.get(s, k - 1)["h"] == x["h"], F.get(s, k + 1)["h"] == x["h"],
                                                F.lit(False))),
            lambda x: x["i"])), total))

    def total(places: Column) -> Column:
        """Each window adds the words that the next one doesn't cover."""
        own = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
        return F.aggregate(own, F.lit(0), lambda a, b: a + b)

    windows = F.transform(F.slice(found, 1, F.greatest(F.size(found) - 2, F.lit(0))), window)
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(covered(w)))


def _repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier one."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1),
                     lambda line: F.trim(line, F.lit(WHITE_SPACE)) != "")
    return _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def ngram_log_ratios(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     trusted_rows: int = 50_000, smoothing: float = 1.0, doubt: float = 3.0) -> DataFrame:
    """One row with ``ratios``: log(trusted / all) for each bucket, from every document's whole text.

    The buckets of n-grams come first. Those of single words follow, where the trusted count is set
    against the expected one, both raised by ``doubt``, and counts only if it is less than 1 / e of it.

    ``trusted`` has the ids of trusted documents; of more than ``trusted_rows``, that many are used,
    picked by a hash of the id. Without any trusted text all ratios are 0.
    """
    chosen = trusted.select(F.col(id_col).alias("trusted_id")).dropna().distinct().orderBy(
        F.xxhash64("trusted_id"), "trusted_id").limit(trusted_rows)
    rows = docs.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text"))
    marked = rows.join(F.broadcast(chosen), F.col("own_id") == F.col("trusted_id"), "left")
    grams = marked.select(F.col("trusted_id").isNotNull().cast("long").alias("trusted"),
                          F.explode(_let(words(F.col("text")), lambda found: F.concat(
                              _ngrams(found), _beginnings(found)))).alias("bucket"))
    counts = stored(grams.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("trusted").alias("t")), "quality")
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("t"), F.lit(0))).first()
    every, good = (x / 2 + smoothing * BUCKETS for x in sums)  # each word is in one bucket of either kind
    ratio = F.lit(0.0)
    if sums[1]:
        avoided = F.log((F.col("t") + doubt) / (F.col("n") * (sums[1] / sums[0]) + doubt))
        ratio = F.when(F.col("bucket") < BUCKETS, F.log((F.col("t") + smoothing) / good)
                       - F.log((F.col("n") + smoothing) / every)).when(avoided < -1, avoided)
    full = counts.sparkSession.range(2 * BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(
        counts, "bucket", "left").select("bucket", F.coalesce(ratio, F.lit(0.0)).alias("ratio"))
    listed = F.sort_array(F.collect_list(F.struct("bucket", "ratio")))
    return full.agg(F.transform(listed, lambda x: x["ratio"]).alias("ratios"))


def judge(docs: DataFrame, ratios: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          min_score: float = -0.25, min_word_score: float = -0.02, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """Statistics and verdict of every document.

    word_chars counts the characters in words, n_symbols those of ``SYMBOLS``, n_dup_lines lines equal
    to an earlier one and n_repeat_words the words in three-word windows found twice or more. base_failed:
    fewer than ``min_words`` words, or more than ``max_repeated`` of them repeated. kept: not that, a score
    of ``min_score`` or more by n-grams and a word_score of ``min_word_score`` or more by words that
    trusted texts avoid. NULL and empty texts have no words and score 0.
    """
    table = stored(ratios, "quality").scalar()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), table.alias("ratios"))

    def measure(found: Column) -> Column:
        def total(buckets: Column) -> Column:
            return F.aggregate(buckets, F.lit(0.0), lambda a, bucket: a + F.get(F.col("ratios"), bucket))

        return F.struct(
            F.size(found).alias("n_words"), F.length(F.array_join(found, "")).alias("word_chars"),
            _repeated_words(found).alias("n_repeat_words"),
            total(_ngrams(found)).alias("score"), total(_beginnings(found)).alias("word_score"))

    rows = rows.select("doc_id", _let(words(F.col("text")), measure).alias("m"),
                       F.coalesce(F.regexp_count("text", F.lit(SYMBOLS)), F.lit(0)).alias("n_symbols"),
                       _repeated_lines(F.col("text")).alias("n_dup_lines"))
    found = rows.select("doc_id", *[c.cast("long").alias(n) for n, c in (
        ("n_words", F.col("m.n_words")), ("word_chars", F.col("m.word_chars")), ("n_symbols", F.col("n_symbols")),
        ("n_dup_lines", F.col("n_dup_lines")), ("n_repeat_words", F.col("m.n_repeat_words")))],
        *[(F.col(f"m.{n}") / F.greatest(F.col("m.n_words"), F.lit(1))).alias(n) for n in ("score", "word_score")])
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("score") >= min_score) & (F.col("word_score") >= min_word_score))
