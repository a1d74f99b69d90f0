"""Multi-step jobs that read, transform and write: syncs, audits, report refreshes, maintenance."""
