"""Near wordings: the same groups as comparing every pair, and notices reworded by hand."""

from __future__ import annotations

import random

from mailledger.operators.wordings import near_wordings


def _groups(spark, texts):
    rows = near_wordings(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert len(rows) == len({t for t in texts if t is not None})
    groups = {}
    for row in rows:
        groups.setdefault(row["wording"], set()).add(row["text"])
    return {frozenset(g) for g in groups.values()}


def test_groups_equal_all_pairs(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices("abcdefghijkl", k=draw.randint(0, 10))) for _ in range(150)]
    group = {t: {t} for t in texts}
    for a in group:
        for b in group:
            x, y = set(a.split()), set(b.split())
            if group[a] is not group[b] and (x == y or 10 * len(x & y) >= 7 * len(x | y)):
                joined = group[a] | group[b]
                group.update(dict.fromkeys(joined, joined))
    assert _groups(spark, [*texts, None]) == {frozenset(g) for g in group.values()}


def test_reworded_notices_fall_together(spark):
    # Notices made up for this test.
    faena = ["Estimados, no hubo faena el <fecha>. Saludos", "estimados: el <fecha> no hubo faena, muchos saludos", "No hubo faena el <fecha>, estimados."]
    veda = ["sin reporte por veda / mantenimiento", "Sin reporte por veda, mantenimiento"]
    assert _groups(spark, [*faena, *veda, "", "..."]) == {frozenset(faena), frozenset(veda), frozenset({"", "..."})}
