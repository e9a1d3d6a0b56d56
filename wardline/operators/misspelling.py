"""Patients registered twice in one tenant because a name or birth date was mistyped.

Two records can be one person when first name, last name and birth date agree but for at most one
typing error.  Whether they are is a matter of chance: strangers share common values, while a
misspelt name is rare.  For every kind of error, expectation maximisation learns how often two
records of a tenant are one person with that error; no known pairs are needed.

Records with equal values are compared as one, so a value that very many share costs one row.
Candidates agree in two fields and in half of the third, which one error cannot prevent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline import session
from wardline.sources.small import broadcast_if_small

FIELDS = ["first", "last", "born", "sex"]
LETTERS = 26
MAX_STEPS = 50


def patient_records(gold: DataFrame) -> DataFrame:
    """One row per tenant and MRN, with the person's data from the earliest admission."""
    data = ["admission_id", "patient_first_name", "patient_last_name", "date_of_birth", "gender"]
    earliest = F.min_by(F.struct(*data), F.struct("admit_datetime", "admission_id"))
    return gold.groupBy("tenant_id", "mrn").agg(earliest.alias("r")).select("tenant_id", "mrn", "r.*")


def _halves(name: Column) -> Column:
    """Starts and ends of a name; two names that differ by one typing error share one of them."""

    def both(length: Column) -> list[Column]:
        # A letter stays free between the halves, so that exchanged neighbours never touch both.
        half = F.greatest(F.floor((length - 1) / 2), F.lit(0)).cast("int")
        return [
            F.concat(half, F.lit("<"), F.left(name, half)),
            F.concat(half, F.lit(">"), F.right(name, half)),
        ]

    return F.array_distinct(F.array(*both(F.length(name)), *both(F.length(name) - 1)))


def _day_month(day: Column) -> Column:
    """A date without the order of its day and month."""
    parts = F.day(day), F.month(day)
    return F.concat_ws("/", F.year(day), F.least(*parts), F.greatest(*parts))


def _block_keys() -> Column:
    first, last, born = F.col("first"), F.col("last"), F.col("born")
    days = F.array(born.cast("string"), F.date_add(born, 1).cast("string"), _day_month(born))
    return F.concat(
        F.transform(_halves(last), lambda half: F.xxhash64(F.lit("last"), "tenant_id", first, born, half)),
        F.transform(_halves(first), lambda half: F.xxhash64(F.lit("first"), "tenant_id", last, born, half)),
        F.transform(days, lambda day: F.xxhash64(F.lit("born"), "tenant_id", first, last, day)),
    )


def is_misspelt(a: Column, b: Column) -> Column:
    """One letter is missing, added or replaced, or two neighbours are exchanged."""
    exchanged = F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))),
        lambda i: F.concat(F.left(a, i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)),
                           F.substring(a, i + 2, F.length(a))) == b,
    )
    edits = F.levenshtein(a, b, 2)
    return (edits == 1) | ((edits == 2) & (F.length(a) == F.length(b)) & exchanged)


def is_misdated(a: Column, b: Column) -> Column:
    """The dates are one day apart, or day and month are exchanged."""
    return (a != b) & ((F.abs(F.datediff(a, b)) == 1) | (_day_month(a) == _day_month(b)))


def _candidates(people: DataFrame, total: int) -> DataFrame:
    """Pairs of different people with at most one error, its kind, and the odds of chance.

    ``ways`` is the number of errors of that kind that could have been made; ``chance`` is the
    probability that a stranger has the second record's values.
    """
    keyed = people.withColumn("key", F.explode(F.array_distinct(_block_keys())))
    same_key = (F.col("left.key") == F.col("right.key")) & (F.col("left.who") < F.col("right.who"))
    pairs = keyed.alias("left").join(keyed.alias("right"), same_key)

    def both(name: str) -> tuple[Column, Column]:
        return F.col(f"left.{name}"), F.col(f"right.{name}")

    same = {f: both(f)[0] == both(f)[1] for f in FIELDS}
    kind = (
        F.when(same["first"] & same["last"] & same["born"], "none")
        .when(same["last"] & same["born"] & is_misspelt(*both("first")), "first")
        .when(same["first"] & same["born"] & is_misspelt(*both("last")), "last")
        .when(same["first"] & same["last"] & is_misdated(*both("born")), "born")
    )
    # Each letter can go, change or get a neighbour.
    spellings = {f: F.length(f"left.{f}") * 2 * LETTERS for f in ("first", "last")}
    ways = F.when(kind == "first", spellings["first"]).when(kind == "last", spellings["last"])
    ways = ways.when(kind == "born", 3).otherwise(1)
    chance = F.lit(1.0)
    for field in FIELDS:
        # The rarer of two values is the mistyped one.
        chance = chance * F.least(*both(f"{field}_n")) / F.lit(float(total))
    found = pairs.select(
        F.col("left.who").alias("a"),
        F.col("right.who").alias("b"),
        F.concat_ws("/", kind, same["sex"].cast("string")).alias("kind"),
        ways.cast("double").alias("ways"),
        chance.alias("chance"),
        (F.col("left.n") * F.col("right.n")).cast("double").alias("pairs"),
        kind.isNotNull().alias("close"),
    )
    return found.where("close").drop("close").dropDuplicates(["a", "b"])


def _equal_records(people: DataFrame, total: int) -> DataFrame:
    """Records with equal values, in the form of :func:`_candidates`."""
    chance = F.lit(1.0)
    for field in FIELDS:
        chance = chance * F.col(f"{field}_n") / F.lit(float(total))
    pairs = (F.col("n") * (F.col("n") - 1) / 2).cast("double")
    return people.where("n > 1").select(
        F.col("who").alias("a"), F.col("who").alias("b"), F.lit("none/true").alias("kind"),
        F.lit(1.0).alias("ways"), chance.alias("chance"), pairs.alias("pairs"),
    )


def _probability(rates: dict[str, float]) -> Column:
    """Probability that a pair is one person, given how frequent each kind of error is."""
    rate = F.lit(0.0)
    for kind, value in rates.items():
        rate = F.when(F.col("kind") == kind, F.lit(value)).otherwise(rate)
    likely = rate / F.col("ways")
    return likely / (likely + F.col("chance"))


def learn_rates(candidates: DataFrame, all_pairs: float, tolerance: float = 0.001) -> dict[str, float]:
    """Share of a tenant's record pairs that are one person, by kind of error."""
    found = candidates.groupBy("kind").agg(F.sum("pairs").alias("pairs")).collect()  # eight kinds at most
    rates = {r.kind: r.pairs / all_pairs for r in found}
    for _ in range(MAX_STEPS if rates else 0):
        expected = candidates.groupBy("kind").agg(F.sum(F.col("pairs") * _probability(rates)).alias("pairs"))
        after = {r.kind: r.pairs / all_pairs for r in expected.collect()}
        settled = all(abs(after[k] - rates[k]) <= tolerance * rates[k] for k in rates)
        rates = after
        if settled:
            break
    return rates


def misspelt_patients(records: DataFrame, threshold: float = 0.5, max_registrations: int = 20) -> DataFrame:
    """Pairs of a tenant's records that are probably one person: both MRNs and the probability.

    ``records`` has one row per tenant and MRN, as :func:`patient_records` gives them.  Case and outer
    spaces of names do not count.  A record without a first name, last name or birth date is in no
    pair.  Neither are records whose values more than ``max_registrations`` records of the tenant share:
    these stand for a placeholder, such as an unknown patient, and not for one person.  ``mrn_a``
    comes before ``mrn_b``.
    """
    session.checkpoint_root(records.sparkSession)
    values = ["tenant_id", *FIELDS]
    members = records.select(
        "tenant_id",
        "mrn",
        F.lower(F.trim("patient_first_name")).alias("first"),
        F.lower(F.trim("patient_last_name")).alias("last"),
        F.col("date_of_birth").alias("born"),
        F.coalesce("gender", F.lit("")).alias("sex"),
    ).where("first <> '' AND last <> '' AND born IS NOT NULL")
    members = members.withColumn("who", F.sha2(F.to_json(F.struct(*values)), 256)).checkpoint()
    people = members.groupBy("who", *values).agg(F.count("*").alias("n")).checkpoint()
    sizes = members.groupBy("tenant_id").agg(F.count("*").cast("double").alias("n"))
    total, all_pairs = sizes.agg(F.sum("n"), F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()
    for field in FIELDS:
        shares = people.groupBy(field).agg(F.sum("n").alias(f"{field}_n"))
        people = people.join(broadcast_if_small(shares), field)
    people = people.where(F.col("n") <= max_registrations)
    candidates = _candidates(people, total or 1).unionByName(_equal_records(people, total or 1)).checkpoint()
    judged = candidates.withColumn("probability", _probability(learn_rates(candidates, all_pairs or 1.0)))
    one = members.select(F.col("who").alias("a"), "tenant_id", F.col("mrn").alias("x"))
    other = members.select(F.col("who").alias("b"), F.col("mrn").alias("y"))
    pairs = judged.where(F.col("probability") >= threshold).select("a", "b", "probability").join(one, "a").join(other, "b")
    return pairs.where("a <> b OR x < y").select(
        "tenant_id", F.least("x", "y").alias("mrn_a"), F.greatest("x", "y").alias("mrn_b"), "probability"
    )
