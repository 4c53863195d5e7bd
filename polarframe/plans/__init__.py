"""Scheduled jobs: the operators applied to stored tables with fixed parameters."""
