"""Identity resolution: the device-ID graph, persons and ID statistics.

Two device IDs are linked when one event carries both; a person is a
connected component of that relation, labelled by its least ID in binary
order.  IDs are compared as exact strings (no 32-bit hashing), so distinct
IDs never merge by accident.  Placeholder values shared by unrelated devices
(an all-zero MAC, say) do link their devices; :func:`hub_ids` finds them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators.graph import connected_components
from adlens.operators.tags import MERGED_FAMILIES, events_with_ids, tag_events
from adlens.schema import ID_COLUMNS
from adlens.session import materialize
from adlens.sinks.writers import tag_map


def _id_sets(ad_log: DataFrame, exclude_ids: DataFrame | None) -> DataFrame:
    """(ids): the distinct ID lists of events, without ``exclude_ids`` (column
    ``id``).  The first ID left is the event's primary one."""
    sets = events_with_ids(ad_log).select("ids").distinct()
    if exclude_ids is None:
        return sets
    kept = (sets.select("ids", F.posexplode("ids").alias("place", "id"))
            .join(exclude_ids.select("id"), "id", "left_anti"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "id")))
    return kept.groupBy("ids").agg(in_order.alias("kept")).select(F.col("kept.id").alias("ids"))


def identity_edges(ad_log: DataFrame, exclude_ids: DataFrame | None = None) -> DataFrame:
    """(src, dst): each event links its primary ID to every ID it carries, itself included.

    The self-link keeps an ID seen alone in the graph.  IDs in ``exclude_ids``
    (column ``id``; known placeholders) are taken out of each event first.
    """
    return (_id_sets(ad_log, exclude_ids).select(F.get("ids", 0).alias("src"), F.explode_outer("ids").alias("dst"))
            .where(F.col("dst").isNotNull()).distinct())


def co_occurrence_stars(ad_log: DataFrame, exclude_ids: DataFrame | None = None) -> DataFrame:
    """(src, dst): each event's least ID linked to every ID of the event.

    Same components as :func:`identity_edges`, but every star is already
    centred on its least member, which saves the components rounds that
    would otherwise move each star's centre there.  IDs in ``exclude_ids``
    link nothing and stay persons of their own.
    """
    star = lambda sets: (sets.select(F.array_min("ids").alias("src"), F.explode_outer("ids").alias("dst"))
                         .where(F.col("dst").isNotNull()))
    if exclude_ids is None:
        return star(events_with_ids(ad_log))  # repeats go with the links' own
    lone = (events_with_ids(ad_log).select(F.explode_outer("ids").alias("id")).distinct()
            .join(exclude_ids.select("id"), "id", "left_semi"))
    return star(_id_sets(ad_log, exclude_ids)).unionByName(lone.select(F.col("id").alias("src"), F.col("id").alias("dst")))


def identity_components(ad_log: DataFrame, exclude_ids: DataFrame | None = None) -> DataFrame:
    """(id, person_id) for every distinct ID of any event."""
    comps = connected_components(co_occurrence_stars(ad_log, exclude_ids))
    return comps.select("id", F.col("component").alias("person_id"))


def person_tags(user_tags: DataFrame, persons: DataFrame) -> DataFrame:
    """(person_id, tag, weight): per-user tag sums moved to their persons.

    Tags are summed per user before the join, so the join sees one row per
    user and tag instead of one per event.  The sums are dealt by person, so
    that a person's profile and IDs meet without a further shuffle.
    """
    p = persons.select(F.col("id").alias("user_id"), "person_id")
    return (user_tags.join(p, "user_id").select("person_id", "tag", "weight")
            .repartition("person_id").groupBy("person_id", "tag")
            .agg(F.sum("weight").cast("bigint").alias("weight")))


def person_profiles(ad_log: DataFrame, stop_words: DataFrame, app_dict: DataFrame,
                    district_cells: DataFrame | None = None,
                    persons: DataFrame | None = None) -> DataFrame:
    """Tags of the merged families summed per person; district tags when
    ``district_cells`` is given.  No alias tags."""
    families = MERGED_FAMILIES + (("district",) if district_cells is not None else ())
    user_tags = tag_events(ad_log, families, stop_words, app_dict, district_cells)
    persons = persons if persons is not None else identity_components(ad_log)
    return person_tags(user_tags, persons)


def nest_person_profiles(tags: DataFrame, persons: DataFrame) -> DataFrame:
    """(person_id, user_ids sorted, tags map sorted by tag) for the profile sink.

    Each ID belongs to exactly one person, so the ID list needs no dedup.
    """
    ids = persons.groupBy("person_id").agg(F.array_sort(F.collect_list("id")).alias("user_ids"))
    maps = tags.groupBy("person_id").agg(tag_map().alias("tags"))
    return (ids.join(maps, "person_id", "left")
            .select("person_id", "user_ids",
                    F.coalesce(F.col("tags"), F.create_map().cast("map<string,bigint>")).alias("tags")))


def person_size_distribution(persons: DataFrame) -> DataFrame:
    sizes = persons.groupBy("person_id").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("persons"))


def hub_ids(ad_log: DataFrame, min_neighbours: int = 30) -> DataFrame:
    """(id, neighbours, users, events) for IDs that co-occur with many other IDs.

    Events are first reduced to distinct ID sets with their event counts;
    an event holds at most fifteen IDs, so the co-occurring pairs of one set
    are bounded, and every count is a distributed aggregation.
    """
    sets = materialize(events_with_ids(ad_log).groupBy("ids").agg(F.count(F.lit(1)).alias("n")))
    rows = sets.select(F.explode("ids").alias("id"), F.get("ids", 0).alias("user_id"), "ids", "n")
    neighbours = (rows.select("id", F.explode(F.array_remove("ids", F.col("id"))).alias("other"))
                  .distinct()
                  .groupBy("id").agg(F.count(F.lit(1)).alias("neighbours"))
                  .where(F.col("neighbours") >= min_neighbours))
    usage = rows.groupBy("id").agg(F.count_distinct("user_id").alias("users"),
                                   F.sum("n").cast("bigint").alias("events"))
    return neighbours.join(usage, "id").select("id", "neighbours", "users", "events")


def primary_id_counts(ad_log: DataFrame) -> DataFrame:
    """(user_id, events, alias_ids): events per primary ID and its distinct other IDs."""
    events = events_with_ids(ad_log)
    sets = materialize(events.groupBy("user_id", "ids").agg(F.count(F.lit(1)).alias("n")))
    counts = sets.groupBy("user_id").agg(F.sum("n").cast("bigint").alias("events"))
    aliases = (sets.select("user_id", F.explode(F.slice("ids", 2, len(ID_COLUMNS))).alias("alias"))
               .groupBy("user_id").agg(F.count_distinct("alias").alias("alias_ids")))
    return (counts.join(aliases, "user_id", "left")
            .select("user_id", "events", F.coalesce(F.col("alias_ids"), F.lit(0)).cast("bigint").alias("alias_ids")))


def id_type_coverage(ad_log: DataFrame) -> DataFrame:
    """(id_column, events, distinct_values) for each of the fifteen ID columns."""
    cells = F.array(*[F.struct(F.lit(name).alias("id_column"), F.col(name).alias("value"))
                      for name, _ in ID_COLUMNS])
    filled = (ad_log.select(F.inline(cells))
              .where(F.col("value").isNotNull() & (F.col("value") != "")))
    stats = filled.groupBy("id_column").agg(F.count(F.lit(1)).alias("events"),
                                            F.count_distinct(F.upper("value")).alias("distinct_values"))
    names = ad_log.sparkSession.createDataFrame([(n,) for n, _ in ID_COLUMNS], "id_column string")
    return (names.join(stats, "id_column", "left")
            .select("id_column",
                    F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
                    F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values")))


def merge_identity_records(records: DataFrame) -> DataFrame:
    """(group_label, names, tags): records linked by any shared name, tags summed.

    Names on a line are linked through a star from its first name; tags ride
    on the first name, so each line counts once.  Lines without names yield
    nothing.
    """
    named = records.where(F.size("names") > 0).withColumn("first", F.get("names", 0))
    edges = named.select(F.col("first").alias("src"), F.explode("names").alias("dst"))
    comps = connected_components(edges)
    label = comps.select(F.col("id").alias("first"), F.col("component").alias("group_label"))
    line_tags = named.select("first", F.inline("tags"))
    tag_sums = (line_tags.join(label, "first")
                .groupBy("group_label", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))
                .groupBy("group_label").agg(tag_map().alias("tags")))
    names = (comps.groupBy(F.col("component").alias("group_label"))
             .agg(F.array_sort(F.collect_list("id")).alias("names")))
    return (names.join(tag_sums, "group_label", "left")
            .select("group_label", "names",
                    F.coalesce(F.col("tags"), F.create_map().cast("map<string,bigint>")).alias("tags")))


def update_persons(persons: DataFrame, new_events: DataFrame) -> DataFrame:
    """(id, previous_person_id, person_id): the stored ``persons`` (id,
    person_id) brought up to date from new events alone.

    Each new event links the persons that its IDs belonged to; an ID that is
    new counts as a person of its own.  Components are searched among the
    persons linked in this way only, so the others cost one lookup.  As a
    person is named by its least ID, the result equals a full run.  New IDs
    have no ``previous_person_id``.
    """
    known = persons.select("id", F.col("person_id").alias("previous_person_id"))
    stars = materialize(co_occurrence_stars(new_events).distinct())
    ids = materialize(stars.select(F.col("dst").alias("id")).distinct().join(known, "id", "left"))
    label = F.coalesce("previous_person_id", "id")
    end = lambda side: ids.select(F.col("id").alias(side), label.alias(f"{side}_person"))
    links = stars.join(end("src"), "src").join(end("dst"), "dst").select("src_person", "dst_person")
    merged = materialize(connected_components(links, src="src_person", dst="dst_person"))
    everyone = known.unionByName(ids.where(F.col("previous_person_id").isNull()))
    merged = merged.select(F.col("id").alias("label"), "component")
    return (everyone.withColumn("label", label).join(merged, "label", "left")
            .select("id", "previous_person_id", F.coalesce("component", "label").alias("person_id")))
