"""Defaults of the ingestion job.

These values must equal those of the mailbox job the package reproduces,
so that its ledgers and object keys line up with existing stores.
"""

# Mailbox search keyword: the first word must occur in the subject, the
# second in the subject or the body.
SUBJECT_TERMS = ("SITRAPESCA",)
SUBJECT_OR_BODY_TERMS = ("CN",)

# Labels a message needs to be picked up (unread and in the inbox).
REQUIRED_LABELS = ("INBOX", "UNREAD")
UNREAD_LABEL = "UNREAD"

# A subject containing this exact text marks a "nothing to report" notice.
NO_REPORT_MARKER = "SIN REPORTE"

# Ledger status values.
STATUS_REPORT = "reporte"
STATUS_NO_REPORT = "sin_reporte"

# Local zone of send dates and times.
LOCAL_ZONE = "America/Lima"

# Fishing zone whose seasons tag the outputs.
SEASON_ZONE = "NORTE_CENTRO"

# Object keys: {ROOT_PREFIX}/{season}/{FOLDER}/{company}/{name}
ROOT_PREFIX = "regionNorteCentro"
FOLDER = "DescargaCorreos"
LEDGER_OBJECT_NAME = "fechas_envio.txt"
LEDGER_EXPORT_NAME = "ledger.csv"

# Longest accepted span, in days, between the first and last date a notice names.
MAX_SPAN_DAYS = 366

# Reject reasons.
REJECT_UNKNOWN_SENDER = "unknown_sender"
REJECT_EMPTY_BODY = "empty_body"
REJECT_RANGE_TOO_LONG = "range_too_long"
REJECT_BAD_ATTACHMENT = "bad_attachment"
REJECT_NO_SEASON = "no_season"

# Table names of an exported mailbox folder.
MESSAGES = "mail_messages"
ATTACHMENTS = "mail_attachments"
DIRECTORY = "sender_directory"
SEASONS = "fishing_seasons"
OBJECTS = "bucket_objects"
DELETE_REQUESTS = "delete_requests"
PROCESSED = "processed_messages"
DESK_MAIL = "desk_mail"
