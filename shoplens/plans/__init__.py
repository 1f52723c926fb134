"""Runnable jobs and queries over a landing folder of raw tables."""
