"""Readers for the two topics, the catalogue bootstrap, routing config and
the code dictionary, plus the sinks the jobs write through."""
