"""Header lookup and sender address extraction, as SQL expressions."""

from __future__ import annotations

# Unicode white space at either end of a string (Spark's trim only removes spaces).
EDGE_SPACE = r"(?U)^\s+|\s+$"


def header_value_sql(name: str, headers: str = "payload.headers") -> str:
    """Value of the first header named exactly ``name`` (case-sensitive), else NULL.

    Headers are an ordered array of ``struct<name, value>`` whose names may
    repeat, so this is a positional lookup rather than a map access.
    """
    assert "'" not in name
    return f"get({headers}.value, array_position({headers}.name, '{name}') - 1)"


def sender_address_sql(from_value: str) -> str:
    """Sender address from a raw ``From`` value.

    The text after the last ``<`` (the whole value when there is none), with
    every ``>`` removed from both ends and then white space removed from both
    ends.  The order matters: ``'Ops <a@x> '`` keeps its ``>``.  Case is kept
    and encoded words are not decoded.  A missing header gives ``''``.
    """
    tail = f"substring_index({from_value}, '<', -1)"
    return f"coalesce(regexp_replace(btrim({tail}, '>'), r'{EDGE_SPACE}', ''), '')"
