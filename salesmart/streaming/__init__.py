"""Structured Streaming jobs that incrementally update the lake and some reports as files arrive.

A store may resend a line months later, so the jobs use no watermarks and never drop late data.
"""
