"""Group and deduplicate documents by the Hamming distance between their SimHash fingerprints."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from tickloom.llm.near_duplicates.components import find_connected_components
from tickloom.llm.near_duplicates.fingerprints import simhash
from tickloom.llm.near_duplicates.links import find_similar_pairs
from tickloom.llm.rows import doc_key, to_keyed_rows
from tickloom.llm.scratch import store, materialize_for_join


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. Texts with no words all have a
    fingerprint of zero, so they are grouped together. Rows with a null id are grouped like any other;
    ``component_id`` is null only if every id in the group is null.
    """
    fingerprints_df, _ = store(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    leaders_df = _leaders(fingerprints_df, "doc_id", max_distance)
    component_id = coalesce("leader", "doc_id").alias("component_id")
    return fingerprints_df.join(leaders_df, "fingerprint", "left").select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each group, preserving all columns.

    Ties on id are broken by a hash of the text. If both id and text are equal, an arbitrary row is kept.
    """
    fingerprints_df, _ = store(
        docs.select(
            doc_key().alias("doc_key"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    grouped_df = fingerprints_df.join(
        _leaders(fingerprints_df, "doc_key", max_distance), "fingerprint"
    )
    is_leader = (col("doc_key") == col("leader")).alias("leads")
    duplicate_keys_df = materialize_for_join(
        grouped_df.groupBy("doc_key", is_leader)
        .count()
        .filter("NOT leads OR count > 1")
    )
    keyed_df = to_keyed_rows(docs)
    deduplicated_df = keyed_df.join(duplicate_keys_df, "doc_key", "left_anti")
    duplicate_leaders_df = duplicate_keys_df.filter("leads")
    if not duplicate_leaders_df.isEmpty():
        # Spark also applies the window group limit before the shuffle, so heavily duplicated keys do not cause skew.
        row_number = F.row_number().over(
            Window.partitionBy("doc_key").orderBy("row.doc_id")
        )
        ranked_df = keyed_df.join(
            duplicate_leaders_df, "doc_key", "left_semi"
        ).withColumn("copy", row_number)
        deduplicated_df = deduplicated_df.unionByName(
            ranked_df.filter("copy = 1").drop("copy")
        )
    return deduplicated_df.select("row.*")


def _leaders(fingerprints_df: DataFrame, key_col: str, max_distance: int) -> DataFrame:
    """Map each ``fingerprint`` in a multi-row group to its ``leader``, the group's minimum ``key_col`` value."""
    distinct_df, _ = store(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(key_col).alias("first"), count("*").alias("copies")
        )
    )
    roots_df = find_connected_components(
        find_similar_pairs(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups_df = components_df.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("size")
    )
    members_df = components_df.join(
        materialize_for_join(groups_df.filter("size > 1")), "root"
    )
    return materialize_for_join(members_df.select("fingerprint", "leader"))
