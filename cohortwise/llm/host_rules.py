"""Quality rules judged by host, in Spark SQL functions alone.

Each document is measured and tested by a few rules. How often a host's
documents fail a rule says something about the host, but little if it has few
documents, so each host's failure rate is shrunk towards the rate usual among
hosts: a beta distribution is fitted to the rates of all hosts and serves as
the prior. A host whose shrunk rate is too high loses all its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.storage import checkpointed

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: A host is dropped when its shrunk failure rate of any rule is above this.
MAX_HOST_RATE = 0.5
#: Words in a window that counts as repeated.
WINDOW = 3


def measure_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, with the text's measures added.

    n_words, word_chars (characters in words), n_symbols, n_lines (lines with
    a word), n_dup_lines (those equal to an earlier one) and n_repeat_words
    (words within three-word windows that the text holds more than once).
    A NULL text measures 0 throughout. Columns of these names are replaced.
    """
    others = [c for c in docs.columns if c not in {text, *MEASURES}]
    body = F.coalesce(F.col(text), F.lit(""))
    cut = docs.select(
        *others,
        F.filter(F.split(body, f"[{SPACES}]+"), lambda word: word != "").alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: F.ltrim(line, F.lit(SPACES)) != "").alias("_lines"),
        (F.length(body) - F.length(F.regexp_replace(body, f"[{SYMBOLS}]", ""))).cast("long").alias("n_symbols"))
    counted = cut.select(
        *others, "_words", "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        # Enough low bits for a position; a window's hash fills the rest of the number.
        F.length(F.bin(F.size("_words"))).alias("_bits"))
    windows = F.expr(f"""sort_array(transform(
        slice(_words, 1, greatest(n_words - {WINDOW - 1}, 0)),
        (word, i) -> shiftleft(xxhash64(word, _words[i + 1], _words[i + 2]), _bits) | i))""")
    placed = counted.select(*others, *[c for c in MEASURES if c != "n_repeat_words"], "_bits", windows.alias("_windows"))
    repeated = placed.withColumn("_at", F.expr("""sort_array(transform(
        filter(_windows, (w, k) -> (k > 0 AND shiftright(w, _bits) = shiftright(_windows[k - 1], _bits))
            OR (k + 1 < size(_windows) AND shiftright(w, _bits) = shiftright(_windows[k + 1], _bits))),
        w -> w & (shiftleft(1L, _bits) - 1)))"""))
    covered = F.expr(f"""aggregate(_at, named_struct('next', 0L, 'words', 0L), (so_far, at) -> named_struct(
        'next', at + {WINDOW}, 'words', so_far.words + at + {WINDOW} - greatest(at, so_far.next)), so_far -> so_far.words)""")
    return repeated.select(*others, *[c for c in MEASURES if c != "n_repeat_words"], covered.alias("n_repeat_words"))


MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def document_rules() -> dict[str, Column]:
    """Each rule's name and the condition under which a measured document fails it."""
    return {
        "too_short": F.col("n_words") < MIN_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > 50 * F.col("n_words"),
        "symbols": 10 * F.col("n_symbols") > F.col("n_words"),
        "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
        "odd_word_length": ~F.col("word_chars").between(3 * F.col("n_words"), 12 * F.col("n_words")),
    }


def shrunk_rate(failed: Column, seen: Column, mean: Column, variance: Column) -> Column:
    """A failure rate pulled towards ``mean`` by a beta prior with these moments.

    With no variance among hosts, every host has the mean rate.
    """
    strength = F.greatest(mean * (1 - mean) / variance - 1, F.lit(0.0))
    return F.when(variance > 0, (failed + strength * mean) / (seen + strength)).otherwise(mean)


def judge_hosts(measured: DataFrame, host: str) -> DataFrame:
    """One row per host: ``host``, ``host_rate`` (its worst shrunk rate) and ``host_kept``.

    A NULL host counts as one host.
    """
    rules = document_rules()
    hosts = measured.groupBy(F.col(host).alias("host")).agg(
        F.count("*").alias("seen"), *[F.count_if(failed).alias(rule) for rule, failed in rules.items()])
    prior = hosts.agg(*[column for rule in rules for column in (
        F.avg(F.col(rule) / F.col("seen")).alias(f"{rule}_mean"),
        F.var_pop(F.col(rule) / F.col("seen")).alias(f"{rule}_variance"))])
    rates = [shrunk_rate(F.col(r), F.col("seen"), F.col(f"{r}_mean"), F.col(f"{r}_variance")) for r in rules]
    # The prior is a single row.
    return hosts.join(F.broadcast(prior)).select("host", F.greatest(*rates).alias("host_rate")).withColumn(
        "host_kept", F.col("host_rate") <= MAX_HOST_RATE)


def apply_host_rules(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """Measured ``docs`` with ``base_failed``, ``host_rate`` and ``kept``, without the text.

    ``base_failed`` marks documents that are too short or mostly repetition.
    The others are kept if their host is.
    """
    rules = document_rules()
    measured = checkpointed(measure_texts(docs, text))
    verdicts = judge_hosts(measured, host)
    mine = measured.drop("base_failed", "host_rate", "kept")
    return (mine.join(verdicts, mine[host].eqNullSafe(verdicts["host"]), "left")
            .withColumn("base_failed", rules["too_short"] | rules["repetitive"])
            .withColumn("kept", ~F.col("base_failed") & F.col("host_kept"))
            .drop(verdicts["host"]).drop("host_kept"))
