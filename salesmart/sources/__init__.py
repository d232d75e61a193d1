"""Data sources and sinks: landing folders, the lake, the warehouse and the master database."""
