"""End-to-end runs: the scheduled refresh, its commit protocol and backfills."""
