"""mailledger: turns an exported report mailbox into submission ledgers with Spark.

Fishing companies e-mail either a daily report with files attached or a
"nothing to report" notice.  The jobs in this package select those e-mails,
match senders to companies, convert send times to Lima local time, expand
notices into the days they cover, and produce a per-company submission
ledger plus the attachments filed by season and company.

Layout:

* ``functions``  column expressions (header lookup, address and date parsing,
  MIME body decoding, base64url, object-key escaping, CSV line rendering);
* ``sources``    readers for the exported tables and for text/CSV objects;
* ``operators``  DataFrame-to-DataFrame building blocks of the ingestion job;
* ``plans``      complete jobs and reports, each a function ``(spark, base)``
  that reads the tables under ``base`` and returns a DataFrame;
* ``sinks``      writers: partitioned ledger tables, merges, file exports;
* ``streaming``  the incremental (Structured Streaming) ingestion and
  streaming reports.
"""

__all__ = ["config"]
