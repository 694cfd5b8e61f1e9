"""Readers of the log, feed captures, states and stored reports."""
