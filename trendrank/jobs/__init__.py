"""Idempotent batch jobs. Rerunning a job, even after a crash, does not duplicate its output."""
