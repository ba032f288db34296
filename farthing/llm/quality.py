"""Quality rules as a ledger: every rule is evaluated once, policies are applied to its bits afterwards.

The ledger holds a document's measurements and one failure bit per rule. A
policy is a named set of rules; applying another version of it, or asking what
a rule contributes, needs the bits alone and never reads a text again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: White space between words.
SPACES = " \t\n\r\x0b\x0c"
#: Characters that pile up in mark-up, tables and boilerplate.
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_shouted")

#: Rules by bit: name and the condition under which a document fails. New rules go to the end.
RULES: tuple[tuple[str, str], ...] = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "100 * n_dup_lines > 60 * n_lines"),
    ("long_words", "word_chars > 20 * n_words"),
    ("short_words", "word_chars < 2 * n_words"),
    ("capitals", "2 * n_shouted > n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A version of the quality policy: a document is rejected if it fails any of ``rules``."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [name for name, _ in RULES]
        return sum(1 << names.index(rule) for rule in set(self.rules))


BASE = Policy("base", ("few_words", "repeated_words"))
FULL = Policy("full-1", tuple(name for name, _ in RULES))


def measure(text: str) -> tuple[int, ...]:
    """The ``MEASURES`` of one text.

    ``n_repeat_words`` counts the words that lie in a window of three words
    found twice or more, its first occurrence included. ``n_dup_lines`` counts
    lines with a word that equal an earlier line, ``n_lines`` all lines with a
    word, ``n_shouted`` words in capitals (of A to Z).
    """
    data = text.encode()
    words = data.split()  # on exactly the characters of SPACES
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        found = Counter(windows)
        covered = 0  # words before this position are counted or done with
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated += i + 3 - max(i, covered)
                covered = i + 3
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(lines),
        sum(map(bytes.isupper, words)),
    )


def measures(text: Column) -> Column:
    """Struct of the ``MEASURES`` (long) of a text column; a NULL text counts as empty."""

    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [measure(t.as_py() or "") for t in texts]
            columns = zip(*rows) if rows else [()] * len(MEASURES)
            yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(MEASURES))

    return measured.asNondeterministic()(text)  # else the optimizer may run it once for each field


def rule_ledger(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ledger of ``docs``: the ``keep`` columns, all measures and ``failures`` (long, one bit per rule)."""
    measured = docs.select(*keep, measures(F.col("text")).alias("_m")).select(*keep, "_m.*")
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, condition) in enumerate(RULES)]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def fails(policy: Policy) -> Column:
    """Whether a ledger row fails ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) != 0


def ablation(ledger: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of ``policy`` does: documents it rejects, and those that only it rejects.

    The ledger is first counted by failure bits, of which there are at most two
    to the number of rules, whatever the number of documents. One row per rule:
    rule, n_rejected, n_only.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    patterns = ledger.groupBy(failed.alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                                for i, (name, _) in enumerate(RULES) if name in policy.rules])).alias("r")
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.select("bits", "n", rules).groupBy("r.rule")
            .agg(F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("n_rejected"),
                 F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("n_only")))


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's measurements and verdicts under the base and the full policy.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, failures.
    """
    ledger = rule_ledger(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return ledger.select("doc_id", *MEASURES[:5], fails(BASE).alias("base_failed"), (~fails(FULL)).alias("kept"),
                         "failures")
