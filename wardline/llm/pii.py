"""Personal data by patterns, and by the contexts in which known identifiers stand.

Fixed patterns find e-mail addresses, IP addresses, card numbers and international phone numbers.
They are the seeds: the words before them become lexical patterns.  Patterns and the values that
stand after them form a graph, which Spark scores in rounds: a pattern is as good as its values,
a value as good as its best pattern.  Numbers that follow a good pattern are identifiers too, even
when no fixed pattern knows their form (a card number with a typing error, a local phone number).

All steps are DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline import session

KINDS = ["email", "ip", "card", "phone"]

# Possessive loops keep Java's matcher from recursing on long runs; starts in the middle of a run
# are skipped (unless a match ended there), as the run's own start would have matched first.
NAME, HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{NAME})){NAME}++@{HOST}++(?:\.{HOST}++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Six digits or more with usual separators: what a context may prove to be an identifier.
    "number": r"(?<![0-9A-Za-z.+@-])[(]?[0-9](?:[ ().-]{0,2}[0-9]){5,}+(?![A-Za-z0-9@])",
}
IP = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
PIECES = "array<struct<kind:string,gap:string,value:string>>"


def passes_luhn(digits: Column) -> Column:
    """The checksum of card numbers: every second digit from the right counts double."""
    back = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        value = F.substring(back, i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + F.when(value > 9, value - 9).otherwise(value)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def holds(kind: str, value: Column) -> Column:
    """Whether a match of the kind's pattern is one: parts, number of digits, checksum."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"\A{IP}\.{IP}\.{IP}\.{IP}\z")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def pieces(text: Column, kind: str) -> Column:
    """The text cut at the matches of a kind's pattern: each gap with the match after it."""
    pattern = PATTERNS[kind]
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    return F.transform(pairs, lambda p: F.struct(F.lit(kind).alias("kind"), p["gap"].alias("gap"), p["value"].alias("value")))


def document_key(id_col: str, text_col: str) -> Column:
    """Tells documents apart by id and text, so that rows without an id or with a repeated one have their own."""
    own = [F.col(id_col), F.col(text_col)]
    return F.struct(F.xxhash64(*own).alias("a"), F.xxhash64(F.lit(1), *own).alias("b"))


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per match: identifiers of the four kinds, and numbers outside them.

    ``start`` and ``end`` are places in characters, summed up over the pieces of the text.  The
    ``context`` is the last two words before the match.
    """
    text = F.col(text_col)
    hit = {
        "email": F.contains(text, F.lit("@")),
        "ip": text.rlike(r"[0-9]\.[0-9]"),
        "card": text.rlike("[0-9][ -]?[0-9]"),
        "phone": text.rlike(r"\+[0-9]"),
        "number": text.rlike("[0-9][ ().-]{0,2}[0-9]"),
    }
    none = F.array().cast(PIECES)
    cut = F.concat(*(F.when(hit[k], pieces(text, k)).otherwise(none) for k in PATTERNS))
    # Read backwards, the words before a match are found without a search through the whole gap.
    words = F.reverse(F.regexp_extract(F.reverse("gap"), r"\A[\s\"'(]*+(\S++\s++\S++)", 1))
    size = F.length("gap") + F.coalesce(F.length("value"), F.lit(0))
    rows = (
        docs.where(text.rlike("[0-9@]"))
        .select(document_key(id_col, text_col).alias("doc"), cut.alias("cut"))
        .select("doc", F.posexplode("cut").alias("place", "piece"))
        .select("doc", "place", "piece.*")
        .where(F.col("value").isNotNull())
        .select("doc", "place", "kind", "value", size.alias("size"), F.lower(F.regexp_replace(words, r"\s+", " ")).alias("context"))
        .distinct()  # repeated rows
    )
    so_far = Window.partitionBy("doc", "kind").orderBy("place")
    placed = rows.withColumn("end", F.sum("size").over(so_far).cast("int"))
    found = placed.withColumn("start", F.col("end") - F.length("value"))
    valid = [(F.col("kind") == kind) & holds(kind, F.col("value")) for kind in PATTERNS]
    return found.where(reduce(Column.__or__, valid)).select("doc", "kind", "start", "end", "value", "context")


def score_contexts(found: DataFrame, rounds: int, min_seeds: int, min_score: float) -> DataFrame:
    """Contexts good enough to prove an identifier, and the kind each proves.

    Works on distinct pairs of context and value, so copies of a text prove nothing more.
    """
    edges = (
        found.where(F.col("context") != "")
        .groupBy("context", "value")
        .agg(F.min(F.when(F.col("kind") != "number", F.col("kind"))).alias("seed"))
    )
    seeded = (
        edges.groupBy("context")
        .agg(F.count("seed").alias("seeds"), F.mode("seed", True).alias("proves"))
        .where(F.col("seeds") >= min_seeds)
    )
    edges = edges.join(seeded, "context")
    known = F.when(F.col("seed") == F.col("proves"), 1.0).when(F.col("seed").isNotNull(), 0.0)
    scored = edges.select("context", "value", "proves", known.alias("known"), F.coalesce(known, F.lit(0.0)).alias("score"))
    for _ in range(rounds):
        contexts = scored.groupBy("context", "proves").agg(F.avg("score").alias("quality"))
        values = (
            scored.drop("score").join(contexts, ["context", "proves"]).groupBy("value", "proves").agg(F.max("quality").alias("best"))
        )
        scored = scored.join(values, ["value", "proves"]).select(
            "context", "value", "proves", "known", F.coalesce("known", "best").alias("score")
        )
    return (
        scored.groupBy("context", "proves").agg(F.avg("score").alias("quality")).where(F.col("quality") >= min_score)
    )


def find_identifiers(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rounds: int = 2,
    min_seeds: int = 5,
    min_score: float = 0.8,
) -> DataFrame:
    """Spans of personal data in every document.

    Returns per document ``id_col`` and two arrays of ``start``, ``end`` (characters, end
    exclusive) and ``kind``, ordered by start and then as in ``KINDS``: ``base`` holds what the
    fixed patterns find, ``spans`` adds numbers that stand after the last two words of a context
    proven by at least ``min_seeds`` distinct card or phone numbers and a score of ``min_score``.
    Added spans never overlap base spans.  Null and empty texts have no spans; rows without an id and
    repeated rows each get their own spans; other columns are ignored, whatever their names.
    """
    session.checkpoint_root(docs.sparkSession)
    found = candidates(docs, id_col, text_col).checkpoint()
    # A number is no e-mail or IP address, whatever stands before it.
    proven = score_contexts(found, rounds, min_seeds, min_score).where(F.col("proves").isin("card", "phone"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct("start", rank.alias("rank"), "end", "kind")
    base = found.where(F.col("kind") != "number").groupBy("doc").agg(F.array_sort(F.collect_list(span)).alias("base"))
    added = (
        found.where(F.col("kind") == "number")
        .join(proven, "context")
        .withColumn("kind", F.col("proves"))
        .groupBy("doc")
        .agg(F.collect_list(span).alias("added"))
    )
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    both = base.join(added, "doc", "full").select(
        "doc", F.coalesce("base", none).alias("base"), F.coalesce("added", none).alias("added")
    )
    apart = F.filter(
        "added",
        lambda a: ~F.exists("base", lambda b: (a["start"] < b["end"]) & (b["start"] < a["end"])),
    )
    every = both.select("doc", "base", F.array_sort(F.concat("base", apart)).alias("spans"))
    return (
        docs.select(F.col(id_col).alias("id"), document_key(id_col, text_col).alias("doc"))
        .join(every, "doc", "left")
        .select(F.col("id").alias(id_col), F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))
    )
