"""Graph jobs that traverse relationships between people."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from jobloom.jobs.tables import PROFILES, read_table, run_flow
from jobloom.operators.graphs import find_roots, group_by_shared_values


def referral_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each person's root referrer and depth in the referral chain, unless the chain contains a cycle."""
    roots_df = find_roots(
        read_table(spark, data_dir, "people"), "person_id", "referrer_id"
    )
    return roots_df.withColumnRenamed("root", "root_id")


def linked_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group profiles into connected components by shared contacts to identify households and duplicate accounts."""
    contacts = PROFILES.map(contact="explode(contacts.value)").map(
        contact="nullif(lower(trim(contact)), '')"
    )
    components_df = group_by_shared_values(
        run_flow(spark, data_dir, contacts), "person_id", "contact"
    )
    joined_df = read_table(spark, data_dir, "profiles").join(
        components_df, "person_id", "left"
    )
    return joined_df.select(
        "person_id",
        coalesce("group_id", "person_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
