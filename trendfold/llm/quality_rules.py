"""Quality rules: a table of thresholds compiled into one Spark projection.

Every rule bounds the ratio of two counts taken from the whole text (words,
characters, symbols, stop words, lines).  The counts and the rules are built-in
column expressions, so one pass over the table judges it and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendfold.llm.arrays import WORD, covered, let, repeated_positions, word_windows, words_of

#: Words in the windows whose repetition counts as repeated text.
REPEAT_WINDOW = 5

#: The commonest function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in that is was it for on with as by at be this are from or an have not they which "
    "le la les de des du et un une en que qui dans pour au sur par est il elle ne pas plus ce se son "
    "der die das und den von zu mit ist ein eine nicht auf dem sich im auch es an als fur sie er wir "
    "el los las y del una con por para su al lo como pero sus se si ya o"
).split()


@dataclass(frozen=True)
class Rule:
    """Keep a text only if ``lowest <= part / whole <= highest``.

    Texts with fewer than ``from_words`` words or with ``part`` under ``from_part`` pass.
    """

    name: str
    part: str
    whole: str | None = None
    lowest: float | None = None
    highest: float | None = None
    from_words: int = 0
    from_part: int = 0

    def broken(self, counts: Column) -> Column:
        part, whole = counts[self.part], counts[self.whole] if self.whole else F.lit(1)
        failed = F.lit(False)
        if self.lowest is not None:
            failed = failed | (part < self.lowest * whole)
        if self.highest is not None:
            failed = failed | (part > self.highest * whole)
        return failed & (counts["n_words"] >= self.from_words) & (part >= self.from_part)


#: Production thresholds.  The first and last alone make up ``base_failed``.  One line
#: that comes twice is no fault, even in a text of three lines.
RULES = (
    Rule("few_words", "n_words", lowest=10),
    Rule("word_length", "word_chars", "n_words", lowest=2, highest=15),
    Rule("symbols", "n_symbols", "n_words", highest=0.1),
    Rule("stop_words", "n_stop_words", "n_words", lowest=0.02, from_words=50),
    Rule("repeated_lines", "n_dup_lines", "n_lines", highest=0.3, from_part=2),
    Rule("repeated_words", "n_repeat_words", "n_words", highest=0.2),
)
BASE_RULES = ("few_words", "repeated_words")


#: Names of the counts, in the order of their groups.
WORD_COUNTS = ("n_words", "word_chars", "n_stop_words", "n_repeat_words")
LINE_COUNTS = ("n_lines", "n_dup_lines")


def text_counts(text: Column) -> Column:
    """The counts that rules compare as one struct, over the whole text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    zero = F.lit(0).cast("long")

    def of_words(words: Column) -> Column:
        repeats = let(word_windows(words, REPEAT_WINDOW), repeated_positions)
        stops = F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.aggregate(words, zero, lambda n, w: n + F.length(w)).alias("word_chars"),
            F.size(stops).cast("long").alias("n_stop_words"),
            let(repeats, lambda at: covered(at, REPEAT_WINDOW)).alias("n_repeat_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    groups = F.struct(
        let(words_of(text), of_words).alias("words"),
        let(lines, of_lines).alias("lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    named = lambda c, group, names: [c[group][n].alias(n) for n in names]
    return let(groups, lambda c: F.struct(*named(c, "words", WORD_COUNTS), *named(c, "lines", LINE_COUNTS), c["n_symbols"].alias("n_symbols")))


def failed_rules(counts: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that the counts break, in table order."""
    return F.array_compact(F.array(*[F.when(r.broken(counts), F.lit(r.name)) for r in rules]))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """Add the counts, ``failed_rules`` and ``kept`` to every row.

    Null and empty texts have no words and fail the word minimum.  Repeated rows
    are judged alike, an empty table gives an empty one.  The input's columns are
    kept inside the struct ``row``, so their names cannot clash.
    """
    judged = let(text_counts(F.col(text)), lambda c: F.struct(c.alias("counts"), failed_rules(c, rules).alias("failed_rules")))
    flat = docs.select(F.struct("*").alias("row"), judged.alias("judged")).select("row", "judged.counts.*", "judged.failed_rules")
    return flat.withColumn("kept", F.size("failed_rules") == 0)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document: its counts, whether the two base rules reject it, and the verdict of all rules."""
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    base_failed = F.arrays_overlap("failed_rules", F.array(*[F.lit(n) for n in BASE_RULES]))
    return judged.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), "kept", "n_lines", "n_stop_words", "failed_rules",
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows that pass every rule, with their own columns.

    The whole verdict is one expression, since Spark copies the expressions behind
    a filter's columns into the filter, once for each time it names them.
    """
    return docs.where(let(text_counts(F.col("text")), lambda c: F.size(failed_rules(c, rules)) == 0))
