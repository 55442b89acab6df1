"""Identity and merged-profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import identity as I
from adlens.operators.graph import component_members, connected_components
from adlens.operators.profiles import PERSON_STORE_LAYOUT, replace_day, update_person_store
from adlens.plans.inputs import ad_log
from adlens.plans.tags import Dictionaries
from adlens.session import stored, work_path
from adlens.sinks.writers import write_and_read_profiles
from adlens.sources.identity_records import read_identity_records as parse_records
from adlens.sources.tables import read_table


def identity_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges of the ID graph: primary ID -> each ID of the same event."""
    return I.identity_edges(ad_log(spark, tables_dir))


def identity_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device ID with its person (least ID of its component)."""
    return I.identity_components(ad_log(spark, tables_dir))


def _person_tags(spark: SparkSession, tables_dir: str, with_districts: bool):
    log = ad_log(spark, tables_dir)
    d = Dictionaries(spark, tables_dir)
    persons = stored(I.identity_components(log))
    tags = I.person_profiles(log, d.stop_words, d.app_dict,
                             d.district_cells if with_districts else None,
                             persons=persons)
    return tags, persons


def person_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(person_id, tag, weight) over the merged families, no district or alias tags."""
    return _person_tags(spark, tables_dir, False)[0]


def person_profiles_with_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As person_profiles, with business-district tags added."""
    return _person_tags(spark, tables_dir, True)[0]


def person_profile_job(spark: SparkSession, tables_dir: str, out: str | None = None,
                       fmt: str = "json") -> DataFrame:
    """Whole merged-profile job: one record per person with sorted IDs and tags."""
    tags, persons = _person_tags(spark, tables_dir, False)
    return write_and_read_profiles(I.nest_person_profiles(tags, persons),
                                   out or work_path(spark, "person_profile_job"), fmt)


def person_store_update(spark: SparkSession, tables_dir: str, day: str = "2026-03-07",
                        out: str | None = None) -> DataFrame:
    """Put the day's merged person profiles into the day-partitioned store at
    ``out``; a new store starts from the table ``person_store``."""
    tags, persons = _person_tags(spark, tables_dir, False)
    return replace_day(spark, out or work_path(spark, "person_store"), PERSON_STORE_LAYOUT, day,
                       lambda stored_day: update_person_store(stored_day, persons, tags, day),
                       seed=read_table(spark, tables_dir, "person_store"))


def person_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.person_size_distribution(I.identity_components(ad_log(spark, tables_dir)))


def hub_ids(spark: SparkSession, tables_dir: str, min_neighbours: int = 30) -> DataFrame:
    return I.hub_ids(ad_log(spark, tables_dir), min_neighbours)


def primary_id_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.primary_id_counts(ad_log(spark, tables_dir))


def id_type_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.id_type_coverage(ad_log(spark, tables_dir))


def read_identity_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identity-merge lines parsed into names and weighted tags."""
    return parse_records(read_table(spark, tables_dir, "merge_lines"))


def identity_record_merge(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Records sharing any name merged, tag weights summed; one JSON line per group."""
    return write_and_read_profiles(I.merge_identity_records(read_identity_records(spark, tables_dir)),
                                   out or work_path(spark, "identity_record_merge"), "json")


def graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, component) for every vertex of the member graph."""
    return connected_components(read_table(spark, tables_dir, "graph_edges"),
                                read_table(spark, tables_dir, "graph_nodes"))


def graph_component_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of each component with their name and age."""
    nodes = read_table(spark, tables_dir, "graph_nodes")
    members = component_members(nodes, read_table(spark, tables_dir, "graph_edges"))
    return members.select("component", "id", "name", F.col("age").cast("int").alias("age"))


def person_components_update(spark: SparkSession, tables_dir: str, day: str = "2026-03-07",
                             store: str | None = None, out: str | None = None) -> DataFrame:
    """Bring stored persons up to date from the events since ``day``.

    ``store`` holds (id, person_id) as of the day before; without it, it is
    made from the older events first.  The new store is written to ``out``,
    and what has changed shows in ``previous_person_id``.
    """
    log = ad_log(spark, tables_dir)
    is_new = F.coalesce(F.col("requestdate") >= day, F.lit(False))
    if store is None:
        store = work_path(spark, "persons")
        I.identity_components(log.where(~is_new)).write.parquet(store)
    out = out or work_path(spark, "persons")
    I.update_persons(spark.read.parquet(store), log.where(is_new)).write.parquet(out)
    return spark.read.parquet(out)
