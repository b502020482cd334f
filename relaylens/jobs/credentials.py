"""Jobs that parse credentials files, track token rotation and detect shared tokens."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    sha2,
    struct,
    transform,
)

from relaylens.functions import sectioned
from relaylens.functions.columns import ColumnOrName
from relaylens.operators.graphs import connected_components
from relaylens.operators.joins import lookup_join
from relaylens.operators.windows import Lead, RowNumber, apply_windows
from relaylens.plans.lineage import materialize
from relaylens.sources.folders import resolve_output_dir
from relaylens.sources.tables import read_table, write_table

# Keys that store the credentials within a profile section.
TOKEN_KEY = "token"
ACCOUNT_KEY = "account"


def parse_entries(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Parse each file into one ``section``, ``key``, ``value`` row per effective entry."""
    sections = files.select(*keep_cols, inline(sectioned.parse_sections("text")))
    return sections.select(
        *keep_cols,
        col("name").alias("section"),
        inline(sectioned.parse_section_entries(col("body"))),
    )


def parse_profiles(text: ColumnOrName) -> Column:
    """Parse named sections, even empty ones, into an array of ``(profile, token, account_id)``."""
    named_sections = F.filter(
        sectioned.parse_sections(text), lambda section: section["name"].isNotNull()
    )
    return transform(
        named_sections,
        lambda section: struct(
            section["name"].alias("profile"),
            sectioned.get_entry_value(section["body"], TOKEN_KEY).alias("token"),
            sectioned.get_entry_value(section["body"], ACCOUNT_KEY).alias("account_id"),
        ),
    )


def credential_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse credentials files and write their sections, keys and values to a table."""
    entries = parse_entries(read_table(spark, data_dir, "profile_files"), "file_id")
    return write_table(
        entries, f"{resolve_output_dir(spark, out_dir)}/credential_entries"
    )


def token_rotation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each profile's token history (SCD Type 2) from all versions of its home's file.

    Returns one row per run of consecutive versions with the same token, exposed only as a hash.
    ``valid_to`` is when the next version was saved, or null while the token is current.
    """
    files = read_table(spark, data_dir, "profile_files")
    version_exprs = {"version": RowNumber(), "replaced_at": Lead("saved_at")}
    versions = apply_windows(files, ["home_id"], ["saved_at", "file_id"], version_exprs)
    token_versions = materialize(
        versions.select("*", inline(parse_profiles("text")))
        .filter(col("token").isNotNull())
        .withColumn("token_sha256", sha2("token", 256))
        .drop("text", "token", "account_id")
    )
    # Gaps and islands: the version minus the per-token row number is constant within a run.
    token_keys = ["home_id", "profile", "token_sha256"]
    ranked = apply_windows(
        token_versions, token_keys, ["version"], {"place": RowNumber()}
    )
    runs = ranked.groupBy(*token_keys, col("version") - col("place")).agg(
        min_by("file_id", "version").alias("first_file_id"),
        F.min("saved_at").alias("valid_from"),
        max_by("replaced_at", "version").alias("valid_to"),
        count("*").alias("n_versions"),
    )
    run_keys = ["home_id", "profile", "first_file_id"]
    return runs.select(
        *run_keys, "token_sha256", "valid_from", "valid_to", "n_versions"
    )


def shared_token_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group homes into connected components by shared token to show the impact of a leak.

    Any non-empty token in any section of any file version links the homes that share it.
    ``group_id`` is the minimum ``home_id`` in the component.
    """
    files = read_table(spark, data_dir, "profile_files")
    tokens = transform(
        sectioned.parse_sections("text"),
        lambda section: sectioned.get_entry_value(section["body"], TOKEN_KEY),
    )
    home_tokens = materialize(
        files.select("home_id", explode(tokens).alias("token"))
        .filter(col("token") != "")
        .distinct()
    )
    # Linking a token's homes to one representative gives the same components as linking all pairs.
    representatives = home_tokens.groupBy("token").agg(F.min("home_id").alias("anchor"))
    edges = lookup_join(home_tokens, representatives, ["token"], ["home_id"], "inner")
    components = connected_components(edges, "home_id", "anchor").toDF(
        "home_id", "group_id"
    )

    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    homes = (
        files.select("home_id")
        .distinct()
        .join(components, "home_id", "left")
        .withColumn("group_id", coalesce("group_id", "home_id"))
    )
    return lookup_join(homes, group_sizes, ["group_id"], ["home_id"]).select(
        "home_id", "group_id", coalesce("group_size", lit(1)).alias("group_size")
    )
