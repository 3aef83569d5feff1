"""Quality rules for documents: one table of thresholds, compiled into one Spark projection."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[ \\t-\\r]+"
SYMBOLS = "[#*$%&|<>]"
PLACE_BITS = 30  # no string has room for more words

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for on with as are was be this by from at or an not have has but they which you we his her "
    "le la les de des du un une et est dans que qui pour pas sur au aux par ne se ce il elle avec "
    "der die das den dem ein eine einer und ist nicht mit von zu auf für im sich des auch als es an "
    "el los las del y en por con para una su al lo como más o a mi"
).split()

# measure: (least, most); None leaves that side open.
RULES: dict[str, tuple[float | None, float | None]] = {
    "n_words": (50, None),
    "word_length": (2.0, 16.0),
    "symbol_ratio": (None, 0.1),
    "stop_word_ratio": (0.04, None),
    "dup_line_ratio": (None, 0.5),
    "repeat_word_ratio": (None, 0.5),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it many times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that the text holds twice or more."""

    def covered(runs: Column) -> Column:
        same = lambda j, h: F.coalesce(F.get(runs, j)["h"] == h, F.lit(False))
        twice = F.filter(runs, lambda r, j: same(j - 1, r["h"]) | same(j + 1, r["h"]))
        places = F.sort_array(F.transform(twice, lambda r: r["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        step = lambda acc, i: F.struct((acc["n"] + i + 3 - F.greatest(i, acc["end"])).alias("n"), (i + 3).alias("end"))
        return F.aggregate(places, start, step, lambda acc: acc["n"])

    def counted(packed: Column) -> Column:
        # A long holds the upper bits of a run's hash and its place; only runs that share those bits go on.
        alike = lambda j, p: F.shiftright(p, PLACE_BITS) == F.shiftright(F.get(packed, j), PLACE_BITS)
        maybe = F.filter(packed, lambda p, j: alike(j - 1, p) | alike(j + 1, p))
        place = lambda p: p.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
        runs = F.sort_array(F.transform(maybe, lambda p: F.struct(run_hash(place(p)).alias("h"), place(p).alias("i"))))
        return F.when(F.size(maybe) > 1, _let(runs, covered)).otherwise(0)

    run_hash = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    places = F.sequence(F.lit(0), F.size(words) - 3)
    packed = F.transform(places, lambda i: run_hash(i).bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(i.cast("long")))
    return F.when(F.size(words) > 3, _let(F.sort_array(packed), counted)).otherwise(0)


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; null counts as empty."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, " \t\x0b\f\r", "") != "")

    def counts(text: Column, words: Column, lines: Column) -> Column:
        measures = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.size(F.split(text, SYMBOLS)) - 1,
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_words(words),
            "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))),
        }
        return F.struct(*(c.cast("long").alias(k) for k, c in measures.items()))

    parts = F.struct(F.coalesce(text, F.lit("")).alias("text"), F.coalesce(words, F.array()).alias("words"), F.coalesce(lines, F.array()).alias("lines"))
    return _let(parts, lambda p: counts(p["text"], p["words"], p["lines"]))


def _compile(rules: dict[str, tuple[float | None, float | None]], measures: dict[str, Column]) -> Column:
    """The names of all rules that a document breaks."""
    broken = []
    for name, (least, most) in rules.items():
        for limit, breaks in ((least, measures[name] < F.lit(least)), (most, measures[name] > F.lit(most))):
            if limit is not None:
                broken.append(F.when(breaks, F.lit(name)))
    return F.array_compact(F.array(*broken))


def judged(docs: DataFrame, text: str = "text", rules: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """``docs`` with a struct column ``quality``: the counts, ``broken`` rules, ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words repeat in runs of
    three.  An existing column named ``quality`` is replaced.  Null, empty and blank
    texts have no words and fail.  No user function runs; all rows are kept.
    """
    m = F.col("quality")
    words, lines = F.greatest(m["n_words"], F.lit(1)), F.greatest(m["n_lines"], F.lit(1))
    measures = {
        "n_words": m["n_words"],
        "word_length": m["word_chars"] / words,
        "symbol_ratio": m["n_symbols"] / words,
        "stop_word_ratio": m["n_stop_words"] / words,
        "dup_line_ratio": m["n_dup_lines"] / lines,
        "repeat_word_ratio": m["n_repeat_words"] / words,
    }
    base = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    broken = _compile(RULES if rules is None else rules, measures)
    verdict = F.struct("quality.*", broken.alias("broken"), base.alias("base_failed"))
    out = docs.withColumn("quality", text_measures(F.col(text))).withColumn("quality", verdict)
    return out.withColumn("quality", m.withField("kept", ~m["base_failed"] & (F.size(m["broken"]) == 0)))
