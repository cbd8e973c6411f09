"""Quality rules: an ordered list of threshold conditions learned from labelled texts.

Sequential covering grows one conjunction of thresholds at a time on part of the labelled
rows, prunes it on the rest and removes what it covers, until no further rule is
precise enough.  The list becomes one conditional Spark expression.  Every count that the learner
looks at is a Spark aggregate over all labelled rows; only those counts reach the driver.

Null texts have no words; all their statistics are 0.  Without labels of both kinds the list
is empty and rejects nothing.
"""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.session import work_dir

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50  # texts with fewer words fail the fixed rule
MAX_REPEAT_PERCENT = 50  # as do those with a larger share of repeated words
BINS = 24  # candidate thresholds per statistic
MIN_PRECISION = 0.97  # a rule must be right on this share of the rows it rejects
MAX_CONDITIONS = 4

SHARES = {
    "symbol_share": ("n_symbols", "n_chars"),
    "upper_share": ("n_upper", "n_chars"),
    "mark_share": ("n_marks", "n_chars"),
    "digit_share": ("n_digits", "n_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
}


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the text by counts of its words, lines, symbols and repetitions."""
    value = F.coalesce(F.col(text), F.lit(""))
    others = [c for c in docs.columns if c != text]
    split = docs.select(
        *others,
        F.length(value).alias("n_chars"),
        # What the character counts below look at, usually a small part of the text.
        F.regexp_replace(value, rf"[^\p{{Lu}}0-9!?{SYMBOLS}]+", "").alias("_marks"),
        F.filter(F.split(value, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.array_remove(F.split(value, r"[\x20\x09-\x0D]+"), "").alias("_words"))
    # Each 3-word window becomes one number: its hash above, its place in the low bits.
    n = F.size("_words")
    hashed = split.select("*", n.alias("n_words"), F.length(F.bin(n)).alias("_bits")).withColumn(
        "_windows", F.when(F.col("n_words") < 4, F.array().cast("array<bigint>")).otherwise(F.sort_array(F.slice(
            F.transform("_words", lambda w, i: F.call_function(
                "shiftleft", F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)), F.col("_bits"))
                .bitwiseOR(i.cast("bigint"))), 1, F.col("n_words") - 2))))

    def like_neighbour(step: int) -> Column:
        """Windows with the same hash as the one ``step`` places on in sorted order."""
        return F.filter("_windows", lambda x, i: F.call_function(
            "shiftrightunsigned", x.bitwiseXOR(F.get("_windows", i + step)), F.col("_bits")) == 0)

    low_bits = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bits")) - 1
    found = hashed.withColumn("_found", like_neighbour(1)).withColumn(
        "_starts", F.when(F.size("_found") > 0, F.transform(
            F.concat("_found", like_neighbour(-1)), lambda x: x.bitwiseAND(low_bits)))
        .otherwise(F.array().cast("array<bigint>")))
    covered = F.size(F.array_distinct(F.concat(
        "_starts", F.transform("_starts", lambda p: p + 1), F.transform("_starts", lambda p: p + 2))))
    counts = {
        "n_words": F.col("n_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": _count_of(F.col("_marks"), SYMBOLS),
        "n_marks": _count_of(F.col("_marks"), "!?"),
        "n_digits": _count_of(F.col("_marks"), "0123456789"),
        "n_upper": F.length(F.translate("_marks", f"0123456789!?{SYMBOLS}", "")),
        "n_chars": F.col("n_chars"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": covered,
    }
    return found.select(*others, *(c.cast("long").alias(name) for name, c in counts.items()))


def with_shares(stats: DataFrame) -> DataFrame:
    """Add the ratios that rules look at; 0 where there is nothing to divide by."""
    return stats.withColumns({
        name: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
        for name, (part, whole) in SHARES.items()})


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass
class DecisionList:
    """Rules in order; a row that meets all conditions of one is rejected by it."""

    rules: list[list[Condition]] = field(default_factory=list)

    def column(self) -> Column:
        """Number of the first rule that rejects the row, from 1; 0 if none does."""
        found = F.lit(0)
        for k in range(len(self.rules), 0, -1):
            found = F.when(_all(self.rules[k - 1]), k).otherwise(found)
        return found

    def __str__(self) -> str:
        return "\n".join(" and ".join(map(str, rule)) for rule in self.rules)


def _all(conditions: list[Condition]) -> Column:
    met = F.lit(True)
    for c in conditions:
        met = met & c.column()
    return met


def _bin(feature: str, thresholds: list[float]) -> Column:
    """How many thresholds lie below the value."""
    return F.size(F.filter(F.array(*map(F.lit, thresholds)), lambda t: t < F.col(feature)))


def learn_rules(rows: DataFrame, features: list[str], bad: str) -> DecisionList:
    """Learn which rows have a true ``bad`` column; ``rows`` should be a written table."""
    cuts = rows.groupBy(F.col(bad).alias("bad")).agg(*(
        F.percentile_approx(f, [i / BINS for i in range(BINS)], 2000).alias(f) for f in features)).collect()
    learned = DecisionList()
    if len(cuts) < 2:
        return learned
    thresholds = {f: sorted({float(x) for row in cuts for x in row[f]}) for f in features}
    grow = F.pmod(F.xxhash64(*features), F.lit(3)) != 0

    def covered(part: DataFrame, *tests: Column) -> list[tuple[int, int]]:
        """Bad and good rows that meet each test."""
        sums = [F.count_if(t & (F.col(bad) == kind)) for t in tests for kind in (True, False)]
        row = part.agg(*(s.alias(f"c{i}") for i, s in enumerate(sums))).first()
        return list(zip(row[::2], row[1::2]))

    def best(part: DataFrame, p0: int, n0: int) -> Condition | None:
        """The condition that gains most information about the bad rows it keeps."""
        bins = F.explode(F.array(*(
            F.struct(F.lit(f).alias("feature"), _bin(f, thresholds[f]).alias("bin")) for f in features)))
        counts = defaultdict(lambda: [0, 0])
        for r in part.select(F.col(bad).alias("bad"), bins.alias("at")).groupBy("at.feature", "at.bin", "bad").count().collect():
            counts[r[0], r[1]][not r["bad"]] += r["count"]
        top, found = 0.0, None
        for f in usable:
            p = n = 0
            for k, threshold in enumerate(thresholds[f]):
                p, n = p + counts[f, k][0], n + counts[f, k][1]
                for above, pp, nn in ((False, p, n), (True, p0 - p, n0 - n)):
                    if pp and nn < n0:
                        gain = pp * (math.log2(pp / (pp + nn)) - math.log2(p0 / (p0 + n0)))
                        if gain > top:
                            top, found = gain, Condition(f, above, threshold)
        return found

    left, usable = rows, list(features)
    while usable:
        rule: list[Condition] = []
        while len(rule) < MAX_CONDITIONS:
            part = left.where(grow & _all(rule))
            (p, n), = covered(part, F.lit(True))
            if not p or not n or not (condition := best(part, p, n)):
                break
            rule.append(condition)
        if not rule:
            break
        # Prune: the shortest beginning of the rule that is as precise on rows not grown on.
        starts = [rule[:k] for k in range(1, len(rule) + 1)]
        worth = [((p + 1) / (p + n + 2), p, n) for p, n in covered(left.where(~grow), *map(_all, starts))]
        k = max(range(len(starts)), key=lambda k: (round(worth[k][0], 3), -k))
        _, p, n = worth[k]
        if not p or p < MIN_PRECISION * (p + n):
            usable.remove(rule[0].feature)  # it misled the rule; try without it until the next one is found
            continue
        learned.rules.append(starts[k])
        left, usable = left.where(~_all(starts[k])), list(features)
    return learned


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document with ``rule``, the number of the rule that rejects it (0:
    none), learned from ``labels`` (doc_id, quality 0 or 1)."""
    spark = docs.sparkSession
    target = work_dir(spark, "text-statistics")
    text_statistics(docs.select("doc_id", "text")).write.parquet(target)
    stats = with_shares(spark.read.parquet(target))
    labelled = work_dir(spark, "labelled-statistics")
    (stats.join(labels.where(F.col("quality").isNotNull())
                .select("doc_id", (F.col("quality") == 0).alias("bad")), "doc_id")
     .select("bad", "n_words", *SHARES).write.parquet(labelled))
    rules = learn_rules(spark.read.parquet(labelled), ["n_words", *SHARES], "bad")
    return stats.withColumn("rule", rules.column())


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that no learned rule rejects."""
    rejected = judge(docs, labels).where(F.col("rule") > 0).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by a fixed rule on length and repetition, then by learned ones."""
    judged = judge(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                   spark.read.parquet(f"{tables_dir}/labels.parquet"))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("rule") == 0)).alias("kept"), "rule")
