"""Restartable batch jobs that combine operators with stored tables."""
