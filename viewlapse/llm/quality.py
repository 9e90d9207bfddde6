"""Quality rules whose cutoffs carry a guarantee against rejecting good texts.

A rule rejects a text when one of its signals is above a cutoff. Cutoffs are
chosen on labelled rows, for every stratum by itself. The cutoffs are lowered in
one fixed order, and after each step the exact binomial test must show that all rules
together reject no more than the allowed share of good texts; the first step that
fails ends the order. As each step rejects all that the steps before it reject, every test
may use the whole allowance, and only the strata share the error. Among the cutoffs
reached that reject more bad texts than good ones, the one
that rejects most bad texts is taken. A
stratum with too few labels to show anything rejects nothing. Everything runs as
DataFrame expressions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlapse.llm.graphs import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5
MAX_FALSE_REJECTION = 0.02
ERROR = 0.05
CUTOFFS = tuple(round(0.02 * step, 2) for step in range(1, 50))
# How far each signal's cutoff is lowered, in this order: first what ordinary prose hardly reaches, then signals that it has least of.
ORDER = (("symbols", 0.1), ("capitals", 0.3), ("repeats", 0.2), ("symbols", 0.0), ("repeats", 0.0), ("capitals", 0.0))


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """How many words lie in a run of ``size`` words that the array holds at least twice."""
    runs = F.sequence(F.lit(0), F.size(words) - size)
    hashed = F.transform(runs, lambda i: F.struct(
        F.xxhash64(*[F.get(words, i + step) for step in range(size)]).alias("h"), i.alias("i")))

    def shared(sorted_runs: Column) -> Column:
        return F.array_sort(F.transform(F.filter(sorted_runs, lambda run, at: (
            run["h"] == F.get(sorted_runs, at + 1)["h"]) | ((at > 0) & (run["h"] == F.get(sorted_runs, F.greatest(at - 1, F.lit(0)))["h"]))),
            lambda run: run["i"]))

    def covered(starts: Column) -> Column:
        end = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(starts, end, lambda made, start: F.struct(
            (start + size).alias("end"), (made["n"] + start + size - F.greatest(start, made["end"])).alias("n")))["n"]

    # Each step binds its array once: an expression that names it twice would compute it twice.
    bound = F.transform(F.array(F.sort_array(hashed)), shared)
    return F.when(F.size(words) > size, F.element_at(F.transform(bound, covered), 1)).otherwise(0).cast("long")


def measure(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add counts of words, word characters, symbols, repeated lines and repeated words.

    A null text counts as empty. Columns that have these names already are replaced.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.regexp_like(line, F.lit(WORD)))
    words = F.array_remove(F.split(body, r"[\x20\x09-\x0D]+"), "")
    counts = F.transform(F.array(words), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    repeated = F.transform(F.array(lines), lambda all_lines: F.size(all_lines) - F.size(F.array_distinct(all_lines)))
    measured = documents.drop(*names, "_words").withColumn("_words", F.element_at(counts, 1))
    return measured.withColumns({
        "n_words": F.col("_words.n_words"),
        "word_chars": (F.length(body) - F.length(F.regexp_replace(body, WORD, ""))).cast("long"),
        "n_symbols": F.length(F.regexp_replace(body, SYMBOLS, "")).cast("long"),
        "n_dup_lines": F.element_at(repeated, 1).cast("long"),
        "n_repeat_words": F.col("_words.n_repeat_words"),
        "n_capitals": F.length(F.regexp_replace(body, r"\P{Lu}+", "")).cast("long"),
    }).drop("_words")


def signals() -> dict[str, Column]:
    """The shares, each from 0 to 1, that cutoffs apply to, from the columns of :func:`measure`."""
    share = {"symbols": ("n_symbols", "word_chars"), "capitals": ("n_capitals", "word_chars"),
             "repeats": ("n_repeat_words", "n_words")}
    return {name: F.coalesce(F.try_divide(part, whole), F.lit(0.0)) for name, (part, whole) in share.items()}


def _log_gamma(x: Column) -> Column:
    """Stirling's series, moved up by ten for precision."""
    z = x + 10.0
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * F.pow(z, F.lit(5.0)))
    return series - reduce(lambda a, b: a + b, [F.log(x + float(i)) for i in range(10)])


def binomial_tail(hits: Column, trials: Column, share: float) -> Column:
    """Probability of at most ``hits`` successes in ``trials`` with success probability ``share``.

    Summed from the largest term down, to about ten digits; terms that no longer
    count are left out. Once ``hits`` passes the expected number by one, where no
    test can succeed, the result is 1.
    """
    k, n = hits.cast("double"), trials.cast("double")
    peak = F.exp(_log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * math.log(share) + (n - k) * math.log1p(-share))
    steps = F.least(k, F.lit(60.0) + 40 * F.sqrt(n * share * (1 - share))).cast("int")
    first = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def step(made: Column, i: Column) -> Column:
        at = k - i + 1
        term = made["term"] * at * (1 - share) / ((n - at + 1) * share)
        return F.struct(term.alias("term"), (made["total"] + term).alias("total"))

    total = F.aggregate(F.filter(F.sequence(F.lit(0), steps), lambda i: i > 0), first, step)["total"]
    return F.when(k >= n * share + 1, F.lit(1.0)).otherwise(F.least(peak * total, F.lit(1.0)))


def lowering_steps(cutoffs: tuple[float, ...] = CUTOFFS, order: tuple[tuple[str, float], ...] = ORDER) -> dict[str, list[int]]:
    """For every signal, the number of the step (from 1) that lowers its cutoff to each of ``cutoffs``."""
    steps: dict[str, dict[float, int]] = {name: {} for name, _ in order}
    for name, least in order:
        for cutoff in sorted(cutoffs, reverse=True):
            if cutoff >= least and cutoff not in steps[name]:
                steps[name][cutoff] = sum(map(len, steps.values())) + 1
    return {name: [own[c] for c in cutoffs] for name, own in steps.items()}


def choose_cutoffs(labelled: DataFrame, stratum: str, good: str, max_false_rejection: float = MAX_FALSE_REJECTION,
                   error: float = ERROR, cutoffs: tuple[float, ...] = CUTOFFS) -> DataFrame:
    """One row per stratum with a map ``cutoffs`` from signal to the cutoff that may be used.

    ``labelled`` has the columns of :func:`measure`; ``good`` names its 0/1 label. ``cutoffs`` ascend.
    With probability ``1 - error`` no stratum rejects more than
    ``max_false_rejection`` of its good texts, by all signals together.
    Rows with another label are left out. A null stratum is a stratum.
    """
    grid = F.array(*[F.lit(c) for c in cutoffs])
    steps = lowering_steps(cutoffs)

    def reached(name: str, value: Column) -> Column:
        above = F.size(F.filter(grid, lambda c: c < value))
        step = F.get(F.array(*[F.lit(s) for s in steps[name]]), above - 1)
        return F.struct(F.lit(name).alias("signal"), above.alias("above"), step.alias("step"))

    each = [reached(name, value) for name, value in signals().items()]
    rows = labelled.where(F.col(good).isin(0, 1)).select(F.col(stratum).alias("stratum"), F.col(good).cast("long").alias("good"), F.array(*each).alias("s"))

    # The first step that rejects a text; 0 stands for the state before any step, which must pass as well.
    last = sum(map(len, steps.values())) + 1
    met = F.coalesce(F.array_min(F.transform("s", lambda s: s["step"])), F.lit(last))
    hits = rows.groupBy("stratum", met.alias("step")).agg(F.sum("good").alias("good"))
    start = hits.select("stratum").distinct().select("stratum", F.lit(0).alias("step"), F.lit(0).cast("long").alias("good"))
    whole = Window.partitionBy("stratum")
    tests = hits.unionByName(start).select("stratum", "step", F.sum("good").over(whole.orderBy("step")).alias("false"), F.sum("good").over(whole).alias("n"))
    share = error / max(1, start.count())
    passed = (F.col("n") > 0) & (binomial_tail(F.col("false"), F.col("n"), max_false_rejection) <= share)
    ends = tests.groupBy("stratum").agg(F.min(F.when((F.col("step") == last) | ~passed, F.col("step"))).alias("end"))
    ends = ends.select(F.col("stratum").alias("_stratum"), F.coalesce("end", F.lit(last)).alias("end"))

    counted = rows.select("stratum", "good", F.inline("s")).where("above > 0").groupBy("stratum", "signal", "above", "step").agg(
        F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad"))
    # A row for every cutoff, also where no text lies between two of them.
    places = F.explode(F.array(*[F.struct(F.lit(name).alias("signal"), F.lit(at + 1).alias("above"), F.lit(step).alias("step"))
                                 for name, own in steps.items() for at, step in enumerate(own)]))
    every = counted.select("stratum").distinct().select("stratum", places.alias("p")).select(
        "stratum", "p.*", F.lit(0).cast("long").alias("good"), F.lit(0).cast("long").alias("bad"))
    merged = every.unionByName(counted).groupBy("stratum", "signal", "above", "step").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    higher = Window.partitionBy("stratum", "signal").orderBy(F.desc("above"))
    rejected = merged.select("stratum", "signal", "above", "step", F.sum("good").over(higher).alias("false"), F.sum("bad").over(higher).alias("true"))
    allowed = rejected.join(ends, F.col("stratum").eqNullSafe(F.col("_stratum"))).where((F.col("step") < F.col("end")) & (F.col("true") > F.col("false")))
    best = allowed.groupBy("stratum", "signal").agg(F.max(F.struct("true", F.get(grid, F.col("above") - 1).alias("cutoff"))).alias("best"))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("signal", "best.cutoff"))).alias("cutoffs"))


def apply_cutoffs(measured: DataFrame, stratum: str, cutoffs: DataFrame) -> DataFrame:
    """Add ``rejected_by``, the names of the signals above their cutoff in the row's stratum."""
    own = signals()
    names = F.array(*[F.when(value > F.col("_cutoffs")[name], F.lit(name)) for name, value in own.items()])
    table = broadcast_if_small(cutoffs.select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("_cutoffs")))
    joined = measured.drop("rejected_by").join(table, F.col(stratum).eqNullSafe(F.col("_stratum")), "left")
    return joined.withColumn("rejected_by", F.array_compact(names)).drop("_stratum", "_cutoffs")
