"""The confirmation job: ingest the exports, queue and send the requests, look up their status, write the reports."""
