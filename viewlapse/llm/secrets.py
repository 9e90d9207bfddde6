"""Secret scan that weighs each candidate by who owns it across the corpus.

Candidates are spans that look like credentials. Their values are hashed and
counted over all rows by distinct repositories and distinct owners: a value that
several owners publish is a copied example, one that stays with few owners looks
live. Assignments, access keys and long hexadecimal runs are always reported;
the further kinds (keyed tokens, signed web tokens, private-key headers) are
reported only when they look live, so that widely copied samples don't count.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewlapse.session import materialize


@dataclass(frozen=True)
class Kind:
    """A kind of candidate: Java pattern, the group that holds the value, its fewest characters."""

    name: str
    pattern: str
    value_group: int = 0
    least: int = 1


# The span patterns of each kind. Where a shortest length stands in the pattern, a shorter
# run could not match at any later place of the same run either.
ALWAYS = (
    Kind("assign", r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Kind("access", r"AKIA[A-Z0-9]{16,}"),
    Kind("hex", r"[0-9a-f]{24,}"),
)
IF_LIVE = (
    Kind("keyed", r"\b(?:ghp_|gho_|ghs_|glpat-|sk_live_|xox[abp]-)[A-Za-z0-9_-]{16,}"),
    Kind("jwt", r"\beyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Kind("private", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{40,}"),
)
EXAMPLE_OWNERS = 3
_RUN = 256
_SPANS = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"


def _spans(text: Column, kind: Kind, number: int) -> Column:
    """All leftmost non-overlapping matches as (start, kind number, end, value); code points, end exclusive."""
    pattern = F.lit(kind.pattern)
    parts = F.struct(F.regexp_extract_all(text, pattern, F.lit(0)).alias("matches"),
                     F.regexp_extract_all(text, pattern, F.lit(kind.value_group)).alias("values"),
                     F.split(text, kind.pattern, -1).alias("between"))

    def span(found: Column, i: Column, start: Column) -> Column:
        end = start + F.length(F.get(found["matches"], i))
        return F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), F.get(found["values"], i).alias("value"))

    def width(found: Column, i: Column) -> Column:
        """Characters from the end of the match before to the end of this one."""
        return (F.length(F.get(found["between"], i)) + F.length(F.get(found["matches"], i))).cast("long")

    def run(found: Column, first: Column) -> Column:
        """Indexes of one run of matches."""
        return F.sequence(first, F.least(first + _RUN, F.size(found["matches"])) - 1)

    def run_starts(found: Column) -> Column:
        """First index and first character of every run."""
        firsts = F.sequence(F.lit(0), F.size(found["matches"]) - 1, F.lit(_RUN))
        none = F.array().cast("array<struct<first:int,at:bigint>>")
        begin = F.struct(F.lit(0).cast("long").alias("at"), none.alias("runs"))
        return F.aggregate(firsts, begin, lambda made, first: F.struct(
            F.aggregate(run(found, first), made["at"], lambda at, i: at + width(found, i)).alias("at"),
            F.concat(made["runs"], F.array(F.struct(first.alias("first"), made["at"].alias("at")))).alias("runs")))["runs"]

    def run_spans(found: Column, begin: Column) -> Column:
        """The spans of one run."""
        none = F.array().cast(_SPANS)
        return F.aggregate(run(found, begin["first"]), F.struct(begin["at"].alias("at"), none.alias("spans")), lambda made, i: F.struct(
            (made["at"] + width(found, i)).alias("at"),
            F.concat(made["spans"], F.array(span(found, i, made["at"] + F.length(F.get(found["between"], i))))).alias("spans")))["spans"]

    # The text is searched once: an expression inside a loop that named the arrays anew would search it for every match.
    # Lists grow by copying, so matches are taken in runs; else a text with very many would take quadratic time.
    located = F.flatten(F.flatten(F.transform(F.array(parts), lambda found: F.transform(run_starts(found), lambda begin: run_spans(found, begin)))))
    return F.when(F.regexp_like(text, pattern), F.filter(located, lambda s: F.length(s["value"]) >= kind.least)).otherwise(F.array().cast(_SPANS))


def find_candidates(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``candidates``: every span of every kind, by start and then kind. A null text has none."""
    body = F.coalesce(F.col(text), F.lit(""))
    found = F.concat(*[_spans(body, kind, i) for i, kind in enumerate((*ALWAYS, *IF_LIVE))])
    return documents.drop("candidates").withColumn("candidates", F.array_sort(found))


def ownership(spans: DataFrame, repository: str, owner: str, text_hash: str) -> DataFrame:
    """How many distinct repositories and owners hold each value hash in texts of their own.

    Copies of one text say nothing about who uses a value, so all copies together count for one owner and repository. Rows are made
    distinct before they are counted, so a value that a large part of the corpus repeats reaches
    the count as one row per text and task. A null owner or repository counts as one more name.
    """
    named = F.struct(F.coalesce(F.col(owner).cast("string"), F.lit("\0")).alias("o"), F.coalesce(F.col(repository).cast("string"), F.lit("\0")).alias("r"))
    texts = spans.groupBy("hash", text_hash).agg(F.min(named).alias("own")).select("hash", "own.o", "own.r")
    repositories = texts.select("hash", "r").distinct().groupBy("hash").agg(F.count("*").alias("repositories"))
    owners = texts.select("hash", "o").distinct().groupBy("hash").agg(F.count("*").alias("owners"))
    return repositories.join(owners, "hash")


def scan_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text", repository: str = "doc_id",
                 owner: str = "source", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per distinct key that holds a secret, with its ``secrets``.

    Each is (start, kind, end, live); ``kind`` is the number of the kind in
    ``(*ALWAYS, *IF_LIVE)``. ``live`` is false for a copied example: a value that at least ``example_owners``
    owners hold, in as many repositories, each in a text of its own. The candidates are kept before they are counted,
    so every text is scanned once. Rows that repeat a key share one list.
    """
    columns = {"_key": F.col(key), "_repository": F.col(repository), "_owner": F.col(owner), "_text": F.col(text), "_text_hash": F.xxhash64(text)}
    found = find_candidates(documents.select(*[c.alias(n) for n, c in columns.items()]), "_text").drop("_text")
    held = materialize(found.where(F.size("candidates") > 0))
    spans = held.select("_key", "_repository", "_owner", "_text_hash", F.explode("candidates").alias("s")).withColumn(
        "hash", F.sha2("s.value", 256))
    counted = ownership(spans, "_repository", "_owner", "_text_hash")
    judged = spans.join(counted, "hash").withColumn("live", F.least("owners", "repositories") < example_owners)
    reported = judged.where((F.col("s.kind") < len(ALWAYS)) | F.col("live"))
    return reported.groupBy(F.col("_key").alias(key)).agg(F.array_sort(F.collect_set(
        F.struct(F.col("s.start").alias("start"), F.col("s.kind").alias("kind"), F.col("s.end").alias("end"), "live"))).alias("secrets"))


def span_list(secrets: Column) -> Column:
    """``kind:start:end`` of all spans, comma-joined."""
    names = F.array(*[F.lit(kind.name) for kind in (*ALWAYS, *IF_LIVE)])
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, secrets: Column, mark: str = "<secret>") -> Column:
    """The text with every live secret replaced by ``mark``; overlapping spans become one mark."""
    first = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("made"))

    def step(state: Column, s: Column) -> Column:
        before = F.substring(text, (state["at"] + 1).cast("int"), (s["start"] - state["at"]).cast("int"))
        return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), F.concat(state["made"], before, F.lit(mark)).alias("made"))
                      ).otherwise(F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["made"].alias("made")))

    live = F.filter(secrets, lambda s: s["live"])
    return F.aggregate(live, first, step, lambda state: F.concat(
        state["made"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))
