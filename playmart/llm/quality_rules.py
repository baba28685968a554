"""Quality rules as a ledger: every rule is evaluated once, policies are applied afterwards.

``judge`` measures each text and stores one bit per failed rule beside the measurements. A
policy is a named set of rules; applying it, comparing two policies or finding out what a
single rule costs (``ablations``) needs only bit operations on the stored ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.columns import let, words

SYMBOLS = r"[#*$%&|<>]+"
HAS_WORD = r"[^\x20\x09-\x0D]"

MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Rule name to the condition on the measures that fails a text. A rule's bit is its place
#: here: add new rules at the end, never reorder, so stored ledgers stay readable.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

#: Policy version to the rules it enforces. Published versions never change.
POLICIES = {
    "base-1": ["too_short", "repeated_phrases"],
    "full-1": ["too_short", "repeated_phrases", "symbols", "repeated_lines", "word_length"],
}


def _repeated_words(w: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the word array ``w``.

    Sorting numbers made of the window's hash and, in the low bits, its position puts equal
    windows side by side. The few with an equal neighbour are compared by their words.
    """
    none = F.lit(0).cast("long")

    def windows(low: Column) -> Column:
        high = F.bitwise_not(low)
        keys = let(high, lambda mask: F.transform(
            w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(mask).bitwiseOR(i.cast("long"))
        ))
        return F.sort_array(F.slice(keys, 1, F.greatest(F.size(w) - 2, F.lit(0))))

    def alike(sorted_keys: Column, step: int, low: Column) -> Column:
        """The keys whose neighbour ``step`` places on has the same hash; they differ in low bits only."""
        return F.filter(sorted_keys, lambda k, i: F.get(sorted_keys, i + step).bitwiseXOR(k).between(none, low))

    def repeats(starts: Column) -> Column:
        texts = F.sort_array(F.transform(starts, lambda p: F.struct(F.slice(w, p + 1, 3).alias("window"), p.alias("at"))))

        def same(s: Column, k: Column, i: Column) -> Column:
            return F.coalesce(F.get(s, i - 1)["window"] == k["window"], F.lit(False)) | (F.get(s, i + 1)["window"] == k["window"])

        return let(texts, lambda s: F.sort_array(F.transform(F.filter(s, lambda k, i: same(s, k, i)), lambda k: k["at"])))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(steps, none, lambda a, x: a + x)

    def count(sorted_keys: Column, low: Column) -> Column:
        def of(firsts: Column) -> Column:
            suspects = F.array_union(firsts, alike(sorted_keys, -1, low))
            starts = F.transform(suspects, lambda k: k.bitwiseAND(low).cast("int"))
            return F.when(F.size(firsts) == 0, none).otherwise(let(let(starts, repeats), covered))

        return let(alike(sorted_keys, 1, low), of)

    # As many low bits, all set, as the largest position needs.
    low_bits = F.conv(F.repeat(F.lit("1"), F.length(F.bin(F.size(w).cast("long")))), 2, 10).cast("long")
    return let(low_bits, lambda low: let(windows(low), lambda keys: count(keys, low)))


def _measures(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(HAS_WORD))
    return let(words(text), lambda w: let(lines, lambda x: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(w).alias("n_repeat_words"),
    )))


def judge(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The ledger: ``key``, the measures and ``failed_rules``, a bit for each rule the text fails.

    One row per input row, repeated rows included. A null text counts as empty, which fails
    ``too_short`` only. Other columns of ``docs`` are left out.
    """
    measured = docs.select(F.col(key), _measures(F.coalesce(F.col(text), F.lit(""))).alias("measures"))
    ledger = measured.select(key, *[F.col("measures")[m].alias(m) for m in MEASURES])
    bits = [F.when(F.expr(rule), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return ledger.withColumn("failed_rules", failed)


def mask(policy: str) -> int:
    """The bits of the rules that a policy version enforces."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def passes(policy: str, failed: str = "failed_rules") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col(failed).bitwiseAND(F.lit(mask(policy)).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy costs: ``rule, failed, failed_alone, kept, kept_without``.

    ``kept_without`` counts the texts that the policy would keep if it lacked the rule. Texts
    are first counted by their failure bits, so the rules are tried on a few rows.
    """
    enforced = F.lit(mask(policy)).cast("long")
    patterns = ledger.groupBy(F.col("failed_rules").bitwiseAND(enforced).alias("failures")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << list(RULES).index(rule)).cast("long").alias("bit")) for rule in POLICIES[policy]
    ])).alias("r")
    tried = patterns.select("failures", "n", rules).select("failures", "n", "r.*")

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    has = F.col("failures").bitwiseAND(F.col("bit")) != 0
    return tried.groupBy("rule").agg(
        count(has).alias("failed"),
        count(F.col("failures") == F.col("bit")).alias("failed_alone"),
        count(F.col("failures") == 0).alias("kept"),
        count((F.col("failures") == 0) | (F.col("failures") == F.col("bit"))).alias("kept_without"),
    )
