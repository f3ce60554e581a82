"""Explicit schemas of the exported tables.

Reading with a declared schema skips footer sampling and fixes column
types, so a malformed export fails at the scan instead of deep in a job.
"""

from __future__ import annotations

from mailledger import config


def _node(children: str | None) -> str:
    fields = (
        "partId: string, mimeType: string, filename: string, "
        "headers: array<struct<name: string, value: string>>, "
        "body: struct<attachmentId: string, size: bigint, data: string>"
    )
    if children:
        fields += f", parts: array<struct<{children}>>"
    return fields


# A MIME node with three levels of parts below it (Spark schemas cannot recurse).
PAYLOAD = _node(_node(_node(_node(None))))

SCHEMAS = {
    config.MESSAGES: (
        "message_id string, thread_id string, history_id bigint, received_at timestamp, "
        "exported_at timestamp, labels array<string>, snippet string, size_estimate bigint, "
        f"payload struct<{PAYLOAD}>"
    ),
    config.ATTACHMENTS: "message_id string, attachment_id string, size bigint, data string, fetched_at timestamp",
    config.DIRECTORY: "correo string, label_empresa string, zona string, estado string",
    config.SEASONS: "temporada string, zona string, start_date date, end_date date, published_at timestamp",
    config.OBJECTS: "object_key string, content binary, size bigint, last_modified timestamp, etag string",
    config.DELETE_REQUESTS: "object_key string, requested_at timestamp, reason string",
    config.PROCESSED: "message_id string, batch_id bigint, committed_at timestamp",
    config.DESK_MAIL: (
        "mail_id bigint, received_at timestamp, from_value string, subject string, body string, label_empresa string"
    ),
}
