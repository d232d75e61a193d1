"""Ingest point-of-sale landing files into the lake: normalise, validate, report and load."""
