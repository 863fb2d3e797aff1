"""Quality rules for documents and for the hosts they come from, in built-in functions only.

Every document is measured: its words, symbols, repeated lines and repeated passages. Two
base rules follow: a document fails if it has too few words, or if too many of its words
stand in passages that it repeats. Two more rules limit its symbols per word and its share of
repeated lines. Documents that fail a rule are then added up by host. A host with few
documents says little, so its failure rate is shrunk towards the rate of all hosts, by a
beta prior whose strength is fitted to the spread of the hosts' own rates. The shrunk rate sets
how strict the limits on symbols and lines are for the host's documents: the loose ones at a
rate of 0, the strict ones at 1. A host whose shrunk rate passes ``worst_host_rate`` is
rejected with all its documents.

Odd rows: a null or empty text has no words and fails. Documents without a host are judged
by the base rules and the loose limits. With one host only, or hosts that are all alike, every host gets
the common rate. Rows that repeat are judged as often as they come. Input columns named like
a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swaykit.llm.text import WORD, without, words_of
from swaykit.session import materialize

PASSAGE = 8  # words in a passage that counts as repeated when found twice
FEWEST_WORDS = 20
MOST_REPEATED = 30  # percent of the words
MOST_SYMBOLS = 20, 5  # for each 100 words: the loose and the strict limit
MOST_DUP_LINES = 50, 30  # percent of the lines, likewise
WORST_HOST_RATE = 0.9
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULTS = [*MEASURES, "n_lines", "base_failed", "kept", "host_rate"]


def measure_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measures of each text and ``base_failed``.

    Passages are compared by a 64-bit hash of their words.
    """
    value = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    own = F.struct(*without(docs, RESULTS)).alias("row")
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(WORD))
    cut = docs.select(own, words_of(value).alias("words"), lines.alias("lines"),
                      F.length(F.regexp_replace(value, r"[^#*$%&|<>]+", "")).alias("n_symbols"))
    last = F.size("words") - PASSAGE + 1
    passages = F.when(last > 1, F.transform(
        F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice("words", i, PASSAGE))))
    cut = cut.select("row", "words", "lines", "n_symbols", passages.alias("passages"))
    repeats = F.size(F.array_distinct("passages")) < F.size("passages")
    placed = F.array_sort(F.transform("passages", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    cut = cut.select("row", "words", "lines", "n_symbols", F.when(repeats, placed).alias("placed"))
    twice = F.filter("placed", lambda p, k: (p.h == F.get("placed", k - 1).h)
                     | (p.h == F.get("placed", k + 1).h))
    cut = cut.select("row", "words", "lines", "n_symbols",
                     F.array_sort(F.transform(twice, lambda p: p.i)).alias("starts"))
    # A repeated passage covers its words up to where the next one starts.
    covered = F.transform("starts", lambda s, k: F.least(
        F.lit(PASSAGE), F.coalesce(F.get("starts", k + 1) - s, F.lit(PASSAGE))))
    return cut.select(
        "row.*", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0))
        .cast("long").alias("n_repeat_words"),
    ).withColumn("base_failed", (F.col("n_words") < FEWEST_WORDS)
                 | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def is_noisy(rate: Column) -> Column:
    """Whether a text has too many symbols or repeated lines for a host with this failure rate."""
    def most(loose: int, strict: int) -> Column:
        return loose - (loose - strict) * rate

    return ((100 * F.col("n_symbols") > most(*MOST_SYMBOLS) * F.col("n_words"))
            | (100 * F.col("n_dup_lines") > most(*MOST_DUP_LINES) * F.col("n_lines")))


def host_rates(measured: DataFrame, host: Column) -> DataFrame:
    """The shrunk failure rate of every host: ``host``, ``host_rate``.

    The prior is a beta distribution with the mean m and the variance v of the hosts' rates;
    v is what remains once the variance that chance alone gives is taken off.
    """
    failed = F.col("base_failed") | is_noisy(F.lit(0.0))
    hosts = (measured.where(host.isNotNull()).groupBy(host.alias("host"))
             .agg(F.count("*").alias("n"), F.sum(failed.cast("long")).alias("failed"))
             .withColumn("rate", F.col("failed") / F.col("n")))
    prior = hosts.agg((F.sum("failed") / F.sum("n")).alias("m"), F.var_pop("rate").alias("spread"),
                      F.avg(1 / F.col("n")).alias("chance"))
    by_chance = F.col("m") * (1 - F.col("m"))
    v = F.greatest(F.col("spread") - by_chance * F.col("chance"), F.lit(1e-6))
    prior = prior.select("m", F.greatest(by_chance / v - 1, F.lit(1.0)).alias("strength"))
    return hosts.join(F.broadcast(prior)).select(  # the prior is a single row
        "host", ((F.col("failed") + F.col("m") * F.col("strength"))
                 / (F.col("n") + F.col("strength"))).alias("host_rate"))


def apply_quality_rules(docs: DataFrame, text: str = "text", host: str = "source",
                        carry: list[str] | None = None,
                        worst_host_rate: float = WORST_HOST_RATE) -> DataFrame:
    """The documents with their measures, ``n_lines``, ``base_failed``, ``host_rate`` and ``kept``.

    ``carry`` names the input columns to return, all if omitted. The measured rows are
    written once, since both the hosts' totals and the verdicts need them. So are the hosts:
    their size is then known, and Spark sends them to every task only if they are few.
    """
    measured = measure_documents(docs, text)
    carried = docs.columns if carry is None else carry
    rows = F.struct(*without(docs.select(*carried), RESULTS)).alias("row")
    kept = materialize(measured.select(rows, F.col(f"`{host}`").alias("host"), *MEASURES,
                                       "n_lines", "base_failed"), "quality-rules")
    hosts = materialize(host_rates(kept, F.col("host")), "quality-hosts")
    rate = F.coalesce("host_rate", F.lit(0.0))
    fine = (rate <= worst_host_rate) & ~is_noisy(rate)
    return kept.join(hosts, "host", "left").select(
        "row.*", *MEASURES, "n_lines", "base_failed", "host_rate", (~F.col("base_failed") & fine).alias("kept"))
