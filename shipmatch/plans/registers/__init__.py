"""Persistent tables maintained by incremental, idempotent loads."""
