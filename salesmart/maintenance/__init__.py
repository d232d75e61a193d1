"""Lake maintenance: reloads, merges, compaction, statistics, comparisons and exports."""
