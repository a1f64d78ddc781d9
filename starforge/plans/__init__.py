"""Composite jobs: warehouse refreshes, crawls, replays and reports."""
