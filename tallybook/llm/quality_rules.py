"""Quality rules from text statistics and from how often lines recur across documents.

Lines are normalised and hashed; for each host the number of different documents that hold a line is counted, and lines
in more than a share of the host's documents are taken as boilerplate. They are cut out of every text. The text
statistics, column expressions over a whole text, then judge what is left. Copies of one text count as one document, so
that a page is not boilerplate for having been copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.text import WORD, stored, whole_text

SYMBOLS = "#*$%&|<>"


#: Steps from a text to its repeated words. Windows are sorted as numbers that hold leading bits of a hash above the
#: position; neighbours with equal leading bits are candidates, and only those are compared as text.
_WINDOW_STEPS = (
    {"_bits": "coalesce(length(bin(size(_words))), 1)"},
    {"_sorted": "sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)), "
                "(w, i) -> shiftleft(xxhash64(w, _words[i + 1], _words[i + 2]), _bits) + i))"},
    {"_near": "transform(filter(_sorted, (x, i) -> (i > 0 AND shiftright(x, _bits) = shiftright(_sorted[i - 1], _bits)) OR "
              "(i + 1 < size(_sorted) AND shiftright(x, _bits) = shiftright(_sorted[i + 1], _bits))), "
              "x -> int(x & (shiftleft(1L, _bits) - 1)))"},
    {"_texts": "sort_array(transform(_near, p -> struct(concat_ws(' ', _words[p], _words[p + 1], _words[p + 2]) AS t, p AS p)))"},
    {"_again": "sort_array(transform(filter(_texts, (x, i) -> (i > 0 AND x.t = _texts[i - 1].t) OR "
               "(i + 1 < size(_texts) AND x.t = _texts[i + 1].t)), x -> x.p))"},
    # Each window adds the words that the one before it did not cover.
    {"n_repeat_words": "aggregate(transform(_again, (p, i) -> IF(i = 0, 3, least(3, p - _again[i - 1]))), 0L, (n, x) -> n + x)"},
)


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines``, ``n_dup_lines`` and ``n_repeat_words`` of the whole text.
    Lines without a word do not count."""
    text = whole_text(text_col)
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.regexp_like(x, F.lit(WORD)))
    rows = docs.withColumns({
        "_words": F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda w: w != ""), "_lines": lines,
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long")})
    rows = rows.withColumns({"n_words": F.size("_words").cast("long"),
                             "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                             "n_lines": F.size("_lines").cast("long"),
                             "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")})
    for step in _WINDOW_STEPS:
        rows = rows.withColumns({name: F.expr(sql) for name, sql in step.items()})
    return rows.drop("_words", "_lines", *(name for step in _WINDOW_STEPS[:-1] for name in step))


def base_rule_failed() -> Column:
    """Too few words, or more than half of them in repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def reads_like_text() -> Column:
    """Words of 3 to 10 characters on average, at most one symbol in 10 words, and at most 3 in 10 lines repeated."""
    return F.col("word_chars").between(3 * F.col("n_words"), 10 * F.col("n_words")) \
        & (10 * F.col("n_symbols") <= F.col("n_words")) & (10 * F.col("n_dup_lines") <= 3 * F.col("n_lines"))


def _normalised(line: Column) -> Column:
    return F.lower(F.trim(line))


def common_lines(docs: DataFrame, max_documents: int = 5, max_share: float = 0.1, text_col: str = "text",
                 host_col: str = "source") -> DataFrame:
    """One row per host with boilerplate: the ``host`` and the ``common`` lines, both as hashes.

    A line is common if more than ``max_share`` of a host's different documents hold it, and more than ``max_documents``,
    as a few documents show no habit of a host. A host thus has at most ``1 / max_share`` times as many common lines as
    its documents have lines on average.
    """
    slim = docs.select(F.xxhash64(host_col).alias("host"), F.xxhash64(text_col).alias("content"), whole_text(text_col).alias("text"))
    lines = F.array_distinct(F.transform(F.filter(F.transform(F.split("text", "\n", -1), _normalised), lambda x: x != ""), lambda x: F.xxhash64(x)))
    hosts = slim.groupBy("host").agg(F.count_distinct("content").alias("host_documents"))
    return slim.select("host", "content", F.explode(lines).alias("line")).groupBy("host", "line") \
        .agg(F.count_distinct("content").alias("documents")).where(F.col("documents") > max_documents) \
        .join(hosts, "host").where(F.col("documents") > max_share * F.col("host_documents")) \
        .groupBy("host").agg(F.collect_list("line").alias("common"))


def apply_quality_rules(docs: DataFrame, max_documents: int = 5, min_left: float = 0.3, id_col: str = "doc_id",
                        text_col: str = "text", host_col: str = "source", max_share: float = 0.1) -> DataFrame:
    """One row per input row: id, the statistics of the whole text, ``base_failed``, ``text_left``, ``kept`` and
    ``clean_text``, the text without the lines that are common on its host (see ``common_lines``).

    A document is kept if it passes the base rule, at least ``min_left`` of the characters in its distinct lines remain
    (``text_left``), and what remains passes the base rule too and reads like text.
    Null text has no words and fails; a null host counts as one host. An empty input gives an empty result.
    """
    # Stored first, so that Spark knows its size: texts are only shuffled to their hosts' lines if those are too many to broadcast.
    common = stored(common_lines(docs, max_documents, max_share, text_col, host_col), "common-lines")
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"), F.xxhash64(host_col).alias("host")) \
        .join(common, "host", "left").withColumn("_all", F.split("text", "\n", -1))
    hashes = F.transform("_all", lambda x: F.xxhash64(_normalised(x)))
    rows = rows.withColumn("_cut", F.when(F.col("common").isNotNull(), F.array_intersect(hashes, "common")))
    is_cut = F.size("_cut") > 0

    def own(line: Column) -> Column:
        return ~F.array_contains("_cut", F.xxhash64(_normalised(line)))

    def characters(lines: Column) -> Column:
        distinct = F.array_distinct(F.transform(lines, _normalised))
        return F.aggregate(distinct, F.lit(0), lambda n, x: n + F.length(x))

    rows = rows.withColumn("_own", F.when(is_cut, F.filter("_all", own)))
    rows = rows.withColumns({
        "text_left": F.when(is_cut, characters(F.col("_own")) / F.greatest(characters(F.col("_all")), F.lit(1))).otherwise(1.0),
        "clean_text": F.when(is_cut, F.array_join("_own", "\n")).otherwise(F.col("text")),
        "_changed": F.when(is_cut, F.array_join("_own", "\n"))}).drop("host", "common", "_all", "_cut", "_own")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
    whole = with_statistics(rows).withColumn("_whole", F.struct(*names)).drop(*names)
    # Only texts that lost lines are measured again.
    rest = with_statistics(whole, "_changed").withColumns({n: F.when(F.col("_changed").isNull(), F.col(f"_whole.{n}")).otherwise(F.col(n)) for n in names})
    judged = rest.withColumn("_passes", ~base_rule_failed() & reads_like_text()) \
        .select(F.col("id").alias(id_col), "_whole.*", "text_left", "clean_text", "_passes")
    return judged.select(id_col, *names[:5], base_rule_failed().alias("base_failed"), "text_left",
                         (~base_rule_failed() & (F.col("text_left") >= min_left) & F.col("_passes")).alias("kept"), "clean_text")
