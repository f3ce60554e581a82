"""Company suggestions: a plain restatement on small rows, accuracy on senders that were held out."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from mailledger import config
from mailledger.functions.headers import sender_address_sql
from mailledger.operators.company_clues import company_clues, suggested_companies
from mailledger.plans import desk_mail
from mailledger.sources.tables import read_table


def _restated(mail, least=0.05):
    votes = defaultdict(Counter)
    for _, company, clues in mail:
        for clue in clues:
            if company is not None:
                votes[clue][company] += 1
    same = {k: sum(n * (n - 1) for n in v.values()) for k, v in votes.items()}
    pairs = {k: sum(v.values()) * (sum(v.values()) - 1) for k, v in votes.items()}
    shares = defaultdict(list)
    for k in votes:
        if pairs[k]:
            shares[k.split(":")[0]].append(same[k] / pairs[k])
    companies = {c for _, c, _ in mail if c is not None}
    out = {}
    for mail_id, company, clues in mail:
        weights = defaultdict(float)
        for clue in clues:
            others = Counter(votes[clue]) - Counter([company])
            usual = shares[clue.split(":")[0]]
            tells = min(0.999, (same.get(clue, 0) + 2 * (sum(usual) / len(usual) if usual else 0.5)) / (pairs.get(clue, 0) + 2))
            for c, n in others.items():
                if n >= least * sum(others.values()):
                    weights[c] += math.log1p(tells / (1 - tells) * len(companies) * n / sum(others.values()))
        if weights:
            best = min(weights, key=lambda c: (-round(weights[c], 9), c))
            odds = sum(math.exp(w) for w in weights.values()) + len(companies) - len(weights)
            out[mail_id] = (best, math.exp(weights[best]) / odds)
    return out


def test_suggestions_equal_a_plain_restatement(spark):
    mail = [(i, [None, "A", "B", "C", "D"][i * i % 5 if i % 7 else i % 5], [f"domain:{i % 4}", f"name:{i * i % 5}", f"vessel:{i % 11}"]) for i in range(60)]
    mail += [(60, "A", []), (61, None, ["vessel:new"]), (62, "B", ["name:alone"]), (63, None, ["name:alone"])]
    rows = suggested_companies(spark.createDataFrame(mail, "id int, company string, clues array<string>")).collect()
    expected = _restated(mail)
    assert {r["id"]: r["suggested"] for r in rows} == {k: v[0] for k, v in expected.items()}
    assert all(math.isclose(r["score"], expected[r["id"]][1], rel_tol=1e-6) for r in rows)


def test_clues_of_a_mail(spark):
    # Names, addresses and texts are made up for this test.
    rows = [
        (1, '"Flota Uno" <Ana@Uno.example>', "Adjunto la faena de la E/P Mar 7.\r\n--\r\nAna\r\nUno"),
        (2, "ana@uno.example", None),
        (3, None, ""),
        (4, "", "--"),
    ]
    df = spark.createDataFrame(rows, "id int, f string, b string").select("id", company_clues("f", "b").alias("clues"))
    found = {r["id"]: set(r["clues"]) for r in df.collect()}
    assert found[1] == {"address:ana@uno.example", "domain:uno.example", "name:flota", "name:uno", "name:ana", "vessel:MAR 7"}
    assert found[2] == {"address:ana@uno.example", "domain:uno.example"}
    assert found[3] == found[4] == set()


def test_beats_the_domain_on_held_out_senders(spark, folder):
    mail = read_table(spark, folder, config.DESK_MAIL).filter("label_empresa != ''")
    held = F.crc32(F.expr(sender_address_sql("from_value"))) % 4 == 0
    mail = mail.select(
        F.col("mail_id").alias("id"), F.when(~held, F.col("label_empresa")).alias("company"),
        company_clues("from_value", "body").alias("clues"), F.when(held, F.col("label_empresa")).alias("truth"),
    ).cache()

    def accuracy(rows):
        suggested = suggested_companies(rows.select("id", "company", "clues")).select("id", "suggested")
        right = F.coalesce((F.col("suggested") == F.col("truth")).cast("int"), F.lit(0))
        return rows.filter("truth IS NOT NULL").join(suggested, "id", "left").agg(F.avg(right)).first()[0]

    by_domain = accuracy(mail.withColumn("clues", F.filter("clues", lambda c: c.startswith("domain:"))))
    assert accuracy(mail) >= max(0.7, by_domain + 0.1)


def test_every_desk_mail_has_a_finding(spark, folder):
    rows = desk_mail.desk_mail_companies(spark, folder).collect()
    assert len(rows) == len({r["mail_id"] for r in rows}) == read_table(spark, folder, config.DESK_MAIL).count()
    assert all((r["finding"] == "undecided") == (r["company"] is None) for r in rows)
    assert all(r["suggested"] != r["company"] and r["score"] >= 0.95 for r in rows if r["finding"] == "contradicted")
