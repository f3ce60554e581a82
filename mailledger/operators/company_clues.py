"""Which company a mail is from, judged by clues that mail with a known company shares with it.

Clues are the sender's address and its domain, the words of the display name and of the signature,
and the vessels that the text names.  Each clue speaks for the companies it came with before, in
proportion to how often it did; naive Bayes joins the clues of one mail, with all companies alike
beforehand.  A mail domain or a word that everybody uses speaks for no one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailledger.functions.headers import sender_address_sql
from mailledger.functions.words import words_in
from mailledger.operators.common import attach

_SIGNATURE = r"(?s).*\n--[ \t]*\r?\n(.*)$"
_VESSEL = r"(?iu)\bE/P\s+(\p{L}+(?:\s+[0-9]+)?)"


def _tagged(kind: str, values: Column) -> Column:
    return F.transform(values, lambda v: F.concat(F.lit(kind + ":"), v))


def company_clues(from_value: str, body: str | None = None) -> Column:
    """Distinct clues of a raw ``From`` value and a plain text body; NULL and empty ones give none."""
    # Senders keep a stray '>' where white space follows it; as a clue it would hide the address.
    address = F.regexp_replace(F.lower(F.expr(sender_address_sql(from_value))), r"[>\s]+$", "")
    domain = F.when(address.contains("@"), F.substring_index(address, "@", -1))
    shown = F.when(F.col(from_value).contains("<"), F.regexp_replace(from_value, "<[^<]*$", ""))
    parts = [
        _tagged("address", F.array(F.nullif(address, F.lit("")))),
        _tagged("domain", F.array(domain)),
        _tagged("name", words_in(shown)),
    ]
    if body is not None:
        parts.append(_tagged("name", words_in(F.regexp_extract(body, _SIGNATURE, 1))))
        vessels = F.regexp_extract_all(F.upper(F.coalesce(F.col(body), F.lit(""))), F.lit(_VESSEL), F.lit(1))
        parts.append(_tagged("vessel", vessels))
    return F.array_compact(F.array_distinct(F.concat(*parts)))


def _telling_clues(votes: DataFrame) -> DataFrame:
    """Adds ``_tells``, the chance that two mails with the clue are from one company, to ``clue``, ``suggested``, ``_n``, ``_of``.

    Rare clues have few pairs of mail to judge by, so the share among all clues of their kind counts as one pair more.
    """
    pairs = votes.groupBy("clue").agg(
        F.sum(F.col("_n") * (F.col("_n") - 1)).alias("_same"), F.first(F.col("_of") * (F.col("_of") - 1)).alias("_pairs")
    ).withColumn("kind", F.substring_index("clue", ":", 1))
    # Each clue weighs alike, or the commonest would speak for all of their kind.
    kinds = pairs.filter("_pairs > 0").groupBy("kind").agg(F.avg(F.col("_same") / F.col("_pairs")).alias("_usual"))
    tells = (F.col("_same") + 2 * F.coalesce("_usual", F.lit(0.5))) / (F.col("_pairs") + 2)
    return votes.join(pairs.join(kinds, "kind", "left").select("clue", F.least(tells, F.lit(0.999)).alias("_tells")), "clue")


def suggested_companies(mail: DataFrame, least_share: float = 0.05) -> DataFrame:
    """The likeliest company of each mail, judged by all other mail.

    ``mail`` holds ``id``, ``company`` (NULL where nobody knows it) and ``clues``.  A mail's own
    company is no vote for itself, so the result also shows which known companies the rest of
    the mail contradicts.  A clue speaks only for companies that have at least ``least_share`` of
    its mail: at most 1 / ``least_share`` of them, however common the clue.

    Returns ``id``, ``company``, ``suggested`` and ``score``, the suggestion's probability.  Mail whose
    clues speak for nobody is left out; ties go to the first name.  Repeated ids are judged as one.
    """
    clues = mail.select("id", "company", F.explode("clues").alias("clue"))
    seen = clues.filter(F.col("company").isNotNull()).groupBy("clue", F.col("company").alias("suggested")).agg(F.count(F.lit(1)).alias("_n"))
    votes = _telling_clues(seen.withColumn("_of", F.sum("_n").over(Window.partitionBy("clue"))))
    votes = votes.filter(F.col("_n") >= least_share * (F.col("_of") - 1))
    companies = mail.agg(F.count_distinct("company").alias("_companies"))

    others = F.col("_n") - F.when(F.col("company") == F.col("suggested"), 1).otherwise(0)
    others_of = F.col("_of") - F.when(F.col("company").isNotNull(), 1).otherwise(0)
    heard = clues.join(votes, "clue").withColumn("_n", others).withColumn("_of", others_of)
    heard = attach(heard.filter((F.col("_n") > 0) & (F.col("_n") >= least_share * F.col("_of"))), companies)
    # How much likelier than a company that the clue never came with: a clue that tells names one of its own, any other names all alike.
    likelier = F.col("_tells") / (1 - F.col("_tells")) * F.col("_companies") * F.col("_n") / F.col("_of")
    judged = heard.groupBy("id", "company", "suggested", "_companies").agg(F.round(F.sum(F.log1p(likelier)), 9).alias("_weight"))
    best = judged.groupBy("id", "company", "_companies").agg(
        F.min(F.struct(F.negative("_weight").alias("minus"), "suggested")).alias("_best"), F.collect_list("_weight").alias("_all")
    )
    top = F.negative("_best.minus")
    heard_of = F.aggregate("_all", F.lit(0.0), lambda total, w: total + F.exp(w - top))
    rest = (F.col("_companies") - F.size("_all")) * F.exp(-top)
    return best.select("id", "company", "_best.suggested", (1 / (heard_of + rest)).alias("score"))
