"""MIME tree access: body text and top-level attachment parts, as SQL expressions.

Spark schemas cannot recurse, so the exported payload has a fixed depth:
the root node and three levels of ``parts`` below it.  The body search
visits nodes breadth-first (root, level 1, level 2, level 3), expressed with
``transform``/``flatten``/``concat`` over the arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_NODE_TYPE = "array<struct<mime:string,filename:string,data:string>>"
_EMPTY = f"cast(array() AS {_NODE_TYPE})"


def _node(n: str) -> str:
    return f"named_struct('mime', {n}.mimeType, 'filename', {n}.filename, 'data', {n}.body.data)"


def _nodes(parts: str, var: str) -> str:
    return f"coalesce(transform({parts}, {var} -> {_node(var)}), {_EMPTY})"


def _below(parts: str, var: str, inner: str) -> str:
    return f"coalesce(flatten(transform({parts}, {var} -> {inner})), {_EMPTY})"


def nodes_sql(payload: str = "payload") -> str:
    """Array of (mime, filename, data) of every node, level by level, in order."""
    level0 = f"array({_node(payload)})"
    level1 = _nodes(f"{payload}.parts", "a")
    level2 = _below(f"{payload}.parts", "a", _nodes("a.parts", "b"))
    level3 = _below(f"{payload}.parts", "a", _below("a.parts", "b", _nodes("b.parts", "c")))
    return f"concat({level0}, {level1}, {level2}, {level3})"


def decode_sql(data: str) -> str:
    """Base64url text (padding optional) to UTF-8 text with U+FFFD replacements; NULL if it can't be decoded.

    Characters outside the alphabet are skipped; what is left can be decoded
    unless one character stands alone in the last group of four.  Searching a text for
    such characters takes many times longer than decoding it, so that is left to the
    few texts that don't match the alphabet as a whole; ``transform`` cleans each text once.
    """
    standard = f"replace(replace({data}, '-', '+'), '_', '/')"
    clean = (
        rf"CASE WHEN {data} RLIKE r'^[A-Za-z0-9+/_-]*+={{0,2}}\z' THEN trim(TRAILING '=' FROM {standard}) "
        f"ELSE regexp_replace({standard}, '[^A-Za-z0-9+/]', '') END"
    )
    text = "CASE WHEN length(c) % 4 != 1 THEN make_valid_utf8(cast(unbase64(c) AS STRING)) END"
    return f"get(transform(array({clean}), c -> {text}), 0)"


def _first_unnamed(nodes: str, mime: str) -> str:
    return f"get(filter({nodes}, n -> n.mime = '{mime}' AND coalesce(n.filename, '') = ''), 0)"


def with_body(df: DataFrame, payload: str = "payload", out: str = "body") -> DataFrame:
    """Add the decoded text body of each message.

    The first unnamed ``text/plain`` node in breadth-first order; failing
    that, the first unnamed ``text/html`` node with every tag (``<`` up to
    the next ``>``) replaced by one space.  Bytes are read as UTF-8 with
    replacement characters; NULL or malformed data gives ``''``; no such node gives NULL.
    """
    staged = df.selectExpr("*", f"{nodes_sql(payload)} AS _nodes").selectExpr(
        "*", f"{_first_unnamed('_nodes', 'text/plain')} AS _plain", f"{_first_unnamed('_nodes', 'text/html')} AS _html"
    )
    body = (
        f"CASE WHEN _plain IS NOT NULL THEN coalesce({decode_sql('_plain.data')}, '') "
        f"WHEN _html IS NOT NULL THEN regexp_replace(coalesce({decode_sql('_html.data')}, ''), '<[^>]*>', ' ') END"
    )
    return staged.selectExpr("*", f"{body} AS {out}").drop("_nodes", "_plain", "_html")


def attachment_parts_sql(payload: str = "payload") -> str:
    """Top-level parts that carry a named attachment.

    Array of ``struct<part_index int, filename string, attachment_id string>``
    for each element of ``payload.parts`` with a non-empty filename and a
    non-empty ``body.attachmentId``; nested parts are not attachments.
    """
    indexed = (
        f"transform({payload}.parts, (p, i) -> named_struct('part_index', i, 'filename', p.filename, "
        f"'attachment_id', p.body.attachmentId))"
    )
    named = f"filter({indexed}, x -> coalesce(x.filename, '') != '' AND coalesce(x.attachment_id, '') != '')"
    empty = "cast(array() AS array<struct<part_index:int,filename:string,attachment_id:string>>)"
    return f"coalesce({named}, {empty})"
