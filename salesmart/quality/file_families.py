"""Group files into families: connected components of files that share line keys.

The files containing a given line key form a *file group* (the ``circle`` column) and are all directly
linked. To compute families, each file gets an edge to its group's anchor file. Direct links are
counted from the sizes of a file's two main groups; only the additional files in its remaining groups
are enumerated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.amounts import zero_if_null
from salesmart.functions.file_names import name_order
from salesmart.operators.graph import connected_components
from salesmart.operators.joins import join_lookup
from salesmart.schema import LINE_KEY
from salesmart.workspace import materialize


def file_families(loaded: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each linked file with its family's first file and size, and its direct link count."""
    members = _get_file_group_members(
        loaded.unionByName(incoming, allowMissingColumns=True)
    )
    edges = members.select(
        F.col("source_file").alias("src"), F.col("anchor").alias("dst")
    )
    families = connected_components(edges.filter("src != dst"), name_order).select(
        F.col("node").alias("source_file"),
        F.col("component").alias("family"),
        F.col("component_size").alias("family_files"),
    )
    return families.join(_count_linked_files(members), "source_file")


def _set_fingerprint(column_name: str) -> Column:
    """Aggregate a set of distinct values into a 128-bit fingerprint without collecting them."""
    return F.struct(
        *(
            F.bit_xor(F.xxhash64(F.lit(half), column_name)).alias(half)
            for half in ("high", "low")
        )
    )


def _get_file_group_members(lines: DataFrame) -> DataFrame:
    """Return one row per distinct file group and member file, with the group's size and anchor."""
    hashed_keys = (
        lines.select(*LINE_KEY, "source_file")
        .dropna()
        .withColumn("key_hash", F.xxhash64(*LINE_KEY))
    )
    # Most keys are unique and can be filtered out by shuffling only their hashes.
    duplicate_hashes = materialize(
        hashed_keys.groupBy("key_hash").count().filter("count > 1").select("key_hash")
    )
    key_files = materialize(
        join_lookup(hashed_keys, duplicate_hashes, ["key_hash"], "left_semi")
        .drop("key_hash")
        .distinct()
    )
    file_groups = materialize(
        key_files.groupBy(*LINE_KEY)
        .agg(
            _set_fingerprint("source_file").alias("circle"),
            F.count("*").alias("size"),
            F.min("source_file").alias("anchor"),
        )
        .filter(F.col("size") > 1)
    )
    return materialize(
        join_lookup(key_files, file_groups, LINE_KEY).drop(*LINE_KEY).distinct()
    )


def _count_linked_files(members: DataFrame) -> DataFrame:
    """Count, for each file, the other files that share a group with it.

    The count covers the other members of its largest group (``home``), plus the extra files in its
    other groups. For the group that adds the most, the extra count is computed once per ``home``
    and reused; only the remaining groups are enumerated. Files with identical group memberships
    (the same ``kind``) share one computation.
    """
    files = materialize(
        members.groupBy("source_file").agg(
            _set_fingerprint("circle").alias("kind"),
            F.max(F.struct("size", "circle")).alias("largest"),
        )
    )
    representatives = files.groupBy("kind", F.col("largest.circle").alias("home")).agg(
        F.min("source_file").alias("source_file")
    )
    group_files = members.select("circle", F.col("source_file").alias("other"))
    other_groups = members.join(representatives, "source_file").filter(
        F.col("circle") != F.col("home")
    )
    other_groups = materialize(other_groups.select("kind", "home", "circle"))
    extra_files = materialize(
        other_groups.select("home", "circle")
        .distinct()
        .join(group_files, "circle")
        .join(group_files.toDF("home", "other"), ["home", "other"], "left_anti")
    )
    extra_counts = extra_files.groupBy("home", "circle").agg(
        F.count("*").alias("beyond")
    )
    other_groups = materialize(
        join_lookup(other_groups, extra_counts, ["home", "circle"])
    )
    secondary_groups = other_groups.groupBy("kind").agg(
        F.max(F.struct("beyond", "circle")).alias("widest")
    )
    remaining_groups = join_lookup(other_groups, secondary_groups, ["kind"]).filter(
        "circle != widest.circle"
    )
    remaining_counts = (
        remaining_groups.select(
            "kind", "home", "circle", F.col("widest.circle").alias("second")
        )
        .join(extra_files, ["home", "circle"])
        .join(group_files.toDF("second", "other"), ["second", "other"], "left_anti")
        .groupBy("kind")
        .agg(F.count_distinct("other").alias("listed"))
    )
    extra_totals = secondary_groups.join(remaining_counts, "kind", "left").select(
        "kind", (F.col("widest.beyond") + zero_if_null("listed")).alias("outsiders")
    )
    link_count = F.col("largest.size") - 1 + zero_if_null("outsiders")
    return files.join(extra_totals, "kind", "left").select(
        "source_file", link_count.alias("linked_files")
    )
