"""Event tagging: weighted tags per primary device ID.

Each event is keyed by its primary ID (see :mod:`adlens.functions.ids`) and
carries at most one of each tag.  Families:

==========  ===============================================================
slot        ``LC`` + slot type when above 0; ``LN`` + slot name when not blank
channel     ``CN`` + ad-platform provider id when above 0
app         ``APP`` + dictionary name, for events that logged no app name
device      OS, network and carrier codes; ``DN`` + device model
region      ``ZP`` + province and ``ZC`` + city when not blank
keyword     ``K`` + each keyword of trimmed length 3..8 that is no stop word
district    ``BS`` + each business-district name of the event's geohash cell
alias       every other device ID of the event, with weight 0
==========  ===============================================================

Plan: one pruned scan builds, per event, one string array: fixed slots for
the single-valued families, then the keyword tokens, alias IDs and custom
tags; an entry's position tells its kind after a single ``posexplode``.
Tags that need a dictionary carry their lookup key (keyword token, app id,
geohash cell).  Entries are summed per user, and only these sums meet the
dictionaries, in one left join with a stored table of them all, which Spark
broadcasts or shuffles by its size.  Family prefixes never collide, so every
(user_id, tag) is one row, and a tag's prefix tells its family.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.functions.coords import with_cell
from adlens.functions.ids import alias_ids, device_ids, has_device_id, primary_id
from adlens.functions.text import is_blank, java_trim, not_blank, split_keep_inner, utf16_length
from adlens.session import stored

ALL_FAMILIES = ("slot", "channel", "app", "device", "region", "keyword", "district", "alias")
# How a family's tags begin; alias tags are device IDs, which begin with none of these.
TAG_PREFIXES = {"slot": ("LC", "LN"), "channel": ("CN",), "app": ("APP",), "device": ("D0", "DN"),
                "region": ("ZP", "ZC"), "keyword": ("K",), "district": ("BS",)}
MERGED_FAMILIES = ("slot", "channel", "app", "device", "region", "keyword")

# Entry kinds: a finished tag, an alias ID, and three dictionary lookups.
TAG, ALIAS, KEYWORD, APP, CELL = "T", "A", "K", "P", "G"

# Operating system by the log's client code; anything else is "other".
OS_CODES = {1: "D00010001", 2: "D00010002", 3: "D00010003"}
OS_OTHER = "D00010004"
# Network type by upper-cased network name.
NETWORK_CODES = {"WIFI": "D00020001", "4G": "D00020002", "3G": "D00020003", "2G": "D00020004"}
NETWORK_OTHER = "D00020005"
# Carrier by exact name: China Mobile, China Unicom, China Telecom.
CARRIER_CODES = {"移动": "D00030001", "联通": "D00030002", "电信": "D00030003"}
CARRIER_OTHER = "D00030004"

KEYWORD_MIN_LEN = 3
KEYWORD_MAX_LEN = 8
GEOHASH_PRECISION = 8


def _code(value: Column, codes: dict, other: str) -> Column:
    expr = None
    for k, code in codes.items():
        expr = F.when(value == F.lit(k), F.lit(code)) if expr is None else expr.when(value == F.lit(k), F.lit(code))
    return expr.otherwise(F.lit(other))


def _tag_if(cond: Column, tag: Column) -> Column:
    return F.when(cond, tag)


def slot_entries() -> list[Column]:
    slot_type = F.coalesce(F.col("adspacetype"), F.lit(0))
    return [
        _tag_if(slot_type > 0, F.concat(F.lit("LC"), slot_type.cast("string"))),
        _tag_if(not_blank(F.col("adspacetypename")), F.concat(F.lit("LN"), F.col("adspacetypename"))),
    ]


def channel_entries() -> list[Column]:
    channel = F.coalesce(F.col("adplatformproviderid"), F.lit(0))
    return [_tag_if(channel > 0, F.concat(F.lit("CN"), channel.cast("string")))]


def device_entries() -> list[Column]:
    return [
        _code(F.col("client"), OS_CODES, OS_OTHER),
        _code(F.upper(F.col("networkmannername")), NETWORK_CODES, NETWORK_OTHER),
        _code(F.col("ispname"), CARRIER_CODES, CARRIER_OTHER),
        _tag_if(not_blank(F.col("device")), F.concat(F.lit("DN"), F.col("device"))),
    ]


def region_entries() -> list[Column]:
    return [
        _tag_if(not_blank(F.col("provincename")), F.concat(F.lit("ZP"), F.col("provincename"))),
        _tag_if(not_blank(F.col("cityname")), F.concat(F.lit("ZC"), F.col("cityname"))),
    ]


def keyword_qualifies(token: Column, min_len: int = KEYWORD_MIN_LEN, max_len: int = KEYWORD_MAX_LEN) -> Column:
    """Trimmed UTF-16 length of an untrimmed token within bounds."""
    return utf16_length(java_trim(token)).between(min_len, max_len)


def raw_keyword_tokens(keywords: Column | None = None) -> Column:
    """Distinct '|'-separated tokens of an event, untrimmed (not yet length-checked)."""
    keywords = F.col("keywords") if keywords is None else keywords
    return F.array_distinct(F.coalesce(F.split(keywords, r"\|", -1), F.array().cast("array<string>")))


def keyword_tokens(keywords: Column | None = None,
                   min_len: int = KEYWORD_MIN_LEN, max_len: int = KEYWORD_MAX_LEN) -> Column:
    """Distinct tokens whose trimmed UTF-16 length is in range (tokens stay untrimmed)."""
    return F.filter(raw_keyword_tokens(keywords), lambda t: keyword_qualifies(t, min_len, max_len))


# Lookup entries share the array of finished tags; a control-character
# marker no tag can start with keeps them apart.
_LOOKUP_MARK = "\u0000"


def app_entries() -> list[Column]:
    return [F.when(is_blank(F.col("appname")) & F.col("appid").isNotNull(),
                   F.concat(F.lit(_LOOKUP_MARK + APP), F.col("appid")))]


CELL_COL = "_cell"


def district_entries() -> list[Column]:
    """Needs the ``_cell`` column that :func:`events_with_ids` adds on request."""
    return [F.when(F.col(CELL_COL).isNotNull(), F.concat(F.lit(_LOOKUP_MARK + CELL), F.col(CELL_COL)))]


def _check_families(families: Iterable[str]) -> set[str]:
    families = set(families)
    unknown = families - set(ALL_FAMILIES)
    if unknown:
        raise ValueError(f"unknown tag families: {sorted(unknown)}")
    return families


def event_entries(families: Iterable[str], ids: Column,
                  custom_rules: Iterable[Column] = ()) -> tuple[Column, Column, list[tuple[str, Column]]]:
    """The entries of each event as one ``array<string>`` plus its layout.

    Returns ``(entries, weights, segments)``: ``entries`` concatenates fixed
    slots for single-valued families (finished tags, or marked lookup keys;
    NULL when absent), then the event's distinct keyword tokens, alias IDs
    and custom tags; ``segments`` names each part with its length, so the
    position of an exploded entry tells its kind.  Parts are distinct by
    construction (family prefixes differ), so no per-event dedup is needed.
    """
    families = _check_families(families)
    singles: list[Column] = []
    if "slot" in families:
        singles += slot_entries()
    if "channel" in families:
        singles += channel_entries()
    if "device" in families:
        singles += device_entries()
    if "region" in families:
        singles += region_entries()
    if "app" in families:
        singles += app_entries()
    if "district" in families:
        singles += district_entries()
    segments: list[tuple[str, Column]] = []
    parts: list[Column] = []
    if singles:
        parts.append(F.array(*singles))
        segments.append(("single", F.lit(len(singles))))
    if "keyword" in families:
        kw = raw_keyword_tokens()
        parts.append(kw)
        segments.append(("keyword", F.size(kw)))
    if "alias" in families:
        al = alias_ids(ids)
        parts.append(al)
        segments.append(("alias", F.size(al)))
    weights = F.array().cast("array<int>")
    for rule in custom_rules:
        r = F.coalesce(rule, F.array())
        parts.append(r["tag"].cast("array<string>"))
        segments.append(("custom", F.size(r)))
        weights = F.concat(weights, r["weight"].cast("array<int>"))
    if not parts:
        return F.array().cast("array<string>"), weights, segments
    entries = parts[0] if len(parts) == 1 else F.concat(*parts)
    return entries, weights, segments


def events_with_ids(ad_log: DataFrame, with_cells: bool = False) -> DataFrame:
    """Events that carry a device ID, with ``ids`` and ``user_id`` added
    (and the geohash cell ``_cell`` of in-box events when asked).

    The ID test is a disjunction of plain column comparisons, so it reaches
    the Parquet reader as a pushed filter.
    """
    events = (ad_log.where(has_device_id())
              .withColumn("ids", device_ids())
              .withColumn("user_id", primary_id(F.col("ids"))))
    if with_cells:
        events = with_cell(events, CELL_COL, GEOHASH_PRECISION)
    return events


def event_entry_rows(ad_log: DataFrame, families: Iterable[str],
                     custom_rules: Iterable[Column] = ()) -> DataFrame:
    """(user_id, kind, key, weight): one row per distinct entry of each event.

    One ``posexplode`` of a string array; the entry's position gives its
    kind, so every expression stays inside generated code.
    """
    families = tuple(families)
    events = events_with_ids(ad_log, with_cells="district" in families)
    entries, weights, segments = event_entries(families, F.col("ids"), custom_rules)
    ends: dict[str, str] = {}
    cols = {}
    offset = F.lit(0)
    for i, (name, length) in enumerate(segments):
        offset = offset + length
        cols[f"_end{i}"] = offset
        ends[name] = f"_end{i}"
    # posexplode_outer: a plain explode would make Catalyst infer a filter on
    # the array and push it, with every staged column inlined, to the scan.
    staged = events.select("user_id", entries.alias("_entries"), weights.alias("_weights"),
                           *[c.alias(n) for n, c in cols.items()])
    exploded = staged.select("user_id", "_weights", *cols.keys(),
                             F.posexplode_outer("_entries").alias("_pos", "_e")).where(F.col("_e").isNotNull())
    pos, e = F.col("_pos"), F.col("_e")
    kind = None
    weight = None
    custom_start: Column = F.lit(0)
    for i, (name, _) in enumerate(segments):
        if name != "custom":
            custom_start = F.col(f"_end{i}")
    for i, (name, _) in enumerate(segments):
        inside = pos < F.col(f"_end{i}")
        if name == "single":
            k = F.when(e.startswith(_LOOKUP_MARK), F.substring(e, 2, 1)).otherwise(F.lit(TAG))
            w = F.lit(1)
        elif name == "keyword":
            k = F.when(keyword_qualifies(e), F.lit(KEYWORD))
            w = F.lit(1)
        elif name == "alias":
            k = F.lit(ALIAS)
            w = F.lit(0)
        else:
            k = F.lit(TAG)
            w = F.get(F.col("_weights"), pos - custom_start)
        kind = F.when(inside, k) if kind is None else kind.when(inside, k)
        weight = F.when(inside, w) if weight is None else weight.when(inside, w)
    if kind is None:
        return ad_log.sparkSession.createDataFrame([], "user_id string, kind string, key string, weight int")
    # Only the fixed slots carry the mark; a keyword may begin with the same character.
    marked = kind.isin(APP, CELL) & e.startswith(_LOOKUP_MARK)
    key = F.when(marked, F.substring(e, 3, 1 << 30)).otherwise(e)
    rows = exploded.select("user_id", kind.alias("kind"), key.alias("key"), weight.cast("int").alias("weight"))
    return rows.where(F.col("kind").isNotNull())


def entry_counts(ad_log: DataFrame, families: Iterable[str],
                 custom_rules: Iterable[Column] = ()) -> DataFrame:
    """(user_id, kind, key, weight): entry weights summed per user.

    Equal entries of a batch are summed before the shuffle, so a device with
    millions of events sends few rows.  The rows are dealt by user: a user's
    entries lie side by side there and compress well, and what follows per
    user needs no further shuffle.
    """
    def summed(batches):
        for batch in batches:
            sums = pa.Table.from_batches([batch]).group_by(["user_id", "kind", "key"]).aggregate([("weight", "sum")])
            yield from sums.select(["user_id", "kind", "key", "weight_sum"]).rename_columns(batch.schema.names).to_batches()

    return (event_entry_rows(ad_log, families, custom_rules)
            .mapInArrow(summed, "user_id string, kind string, key string, weight bigint")
            .repartition("user_id").groupBy("user_id", "kind", "key")
            .agg(F.sum("weight").cast("bigint").alias("weight")))


def district_names(business: Column) -> Column:
    """Distinct names of a comma-joined district value (trailing empties dropped)."""
    return F.array_distinct(split_keep_inner(business, ","))


def lookup_table(stop_words: DataFrame | None = None, app_dict: DataFrame | None = None,
                 district_cells: DataFrame | None = None) -> DataFrame | None:
    """(kind, key, found): all dictionaries in one table, written out so that
    Spark knows its size when it plans the join; None without dictionaries.

    ``found`` holds the tags that the key stands for; a stop word has none.
    """
    parts = []
    if stop_words is not None:
        parts.append(stop_words.select(F.lit(KEYWORD).alias("kind"), F.col("word").alias("key"),
                                       F.array().cast("array<string>").alias("found")).distinct())
    if app_dict is not None:
        parts.append(app_dict.where(F.col("app_name").isNotNull()).select(
            F.lit(APP).alias("kind"), F.col("appid").alias("key"), F.array(F.concat(F.lit("APP"), "app_name")).alias("found")))
    if district_cells is not None:
        parts.append(district_cells.where(not_blank(F.col("business"))).select(
            F.lit(CELL).alias("kind"), F.col("geohash").alias("key"),
            F.transform(district_names(F.col("business")), lambda n: F.concat(F.lit("BS"), n)).alias("found")))
    return stored(reduce(DataFrame.unionByName, parts)) if parts else None


def resolve_entries(rows: DataFrame, lookups: DataFrame | None) -> DataFrame:
    """Entry rows -> (user_id, tag, weight) rows, not yet summed.

    One left join serves all dictionaries.  Finished tags have no key in it.
    A keyword that is a stop word, an app id or cell missing from its
    dictionary, and a blank district value give no tag.
    """
    kind, key = F.col("kind"), F.col("key")
    if lookups is None:
        rows = rows.withColumn("found", F.lit(None).cast("array<string>"))
    else:
        wanted = F.when(kind.isin(KEYWORD, APP, CELL), key)
        t = lookups.select(F.col("kind").alias("_kind"), F.col("key").alias("_key"), "found")
        rows = rows.withColumn("_wanted", wanted).join(t, (F.col("_wanted") == F.col("_key")) & (kind == F.col("_kind")), "left")
    tags = (F.when(kind.isin(TAG, ALIAS), F.array(key))
            .when((kind == KEYWORD) & F.col("found").isNull(), F.array(F.concat(F.lit("K"), key)))
            .otherwise(F.col("found")))
    # explode_outer: a plain explode would make Catalyst infer a size filter
    # and push the whole tag expression below the join.
    return (rows.select("user_id", F.explode_outer(tags).alias("tag"), "weight")
            .where(F.col("tag").isNotNull()))


def family_of(tag: str) -> str:
    """The built-in family that a tag belongs to."""
    return next((family for family, prefixes in TAG_PREFIXES.items() if tag.startswith(prefixes)), "alias")


def tag_events(ad_log: DataFrame, families: Iterable[str] = ALL_FAMILIES,
               stop_words: DataFrame | None = None, app_dict: DataFrame | None = None,
               district_cells: DataFrame | None = None,
               custom_rules: Iterable[Column] = ()) -> DataFrame:
    """(user_id, tag, weight) for the chosen families over all events with an ID.

    ``weight`` counts the user's events carrying the tag (each event once per
    tag, repeated rows included); alias tags weigh 0.  A dictionary that is
    not given leaves its family untagged.

    Entries are first summed per user, so a device with millions of events
    sends few rows to the dictionaries; a second aggregation merges tags that
    different keys map to.  These sums are dealt by user, so that what follows
    per user (a join with its person, its profile) needs no further shuffle.
    """
    families = tuple(families)
    lookups = lookup_table(stop_words if "keyword" in families else None,
                           app_dict if "app" in families else None,
                           district_cells if "district" in families else None)
    tagged = resolve_entries(entry_counts(ad_log, families, custom_rules), lookups)
    return (tagged.repartition("user_id").groupBy("user_id", "tag")
            .agg(F.sum("weight").cast("bigint").alias("weight")))


def remove_stopwords(tokens: DataFrame, stop_words: DataFrame, token_col: str = "token") -> DataFrame:
    """Rows whose token is not exactly a stop word."""
    return tokens.join(stop_words.select(F.col("word").alias(token_col)), token_col, "left_anti")


def join_districts(df: DataFrame, district_cells: DataFrame, cell_col: str = "geohash") -> DataFrame:
    """Add ``business`` by exact cell match (no neighbour or prefix search); blank values miss."""
    d = district_cells.where(not_blank(F.col("business"))).select(
        F.col("geohash").alias(cell_col), "business")
    return df.join(d, cell_col, "left")


# One function per tag family.  Each runs the shared single-scan tagger on
# the family and keeps the tags of the one kind it names.

def _kind(tags: DataFrame, prefix: str) -> DataFrame:
    return tags.where(F.col("tag").startswith(prefix))


def tag_slot_type(events: DataFrame) -> DataFrame:
    """``LC`` + slot type when above 0, no padding."""
    return _kind(tag_events(events, ["slot"]), "LC")


def tag_slot_name(events: DataFrame) -> DataFrame:
    """``LN`` + slot name when not blank."""
    return _kind(tag_events(events, ["slot"]), "LN")


def tag_channel(events: DataFrame) -> DataFrame:
    """``CN`` + ad-platform provider id when above 0."""
    return tag_events(events, ["channel"])


def tag_app(events: DataFrame, app_dict: DataFrame, include_named: bool = False) -> DataFrame:
    """``APP`` + dictionary name for events that logged no app name; with
    ``include_named`` also ``APP`` + the logged name for the others."""
    rules = []
    if include_named:
        rules.append(F.when(not_blank(F.col("appname")), F.array(F.struct(
            F.concat(F.lit("APP"), F.col("appname")).alias("tag"), F.lit(1).alias("weight")))))
    return tag_events(events, ["app"], app_dict=app_dict, custom_rules=rules)


def tag_os(events: DataFrame) -> DataFrame:
    """Operating system code of the client."""
    return _kind(tag_events(events, ["device"]), "D0001")


def tag_network(events: DataFrame) -> DataFrame:
    """Network type code of the upper-cased network name."""
    return _kind(tag_events(events, ["device"]), "D0002")


def tag_carrier(events: DataFrame) -> DataFrame:
    """Carrier code of the exact carrier name."""
    return _kind(tag_events(events, ["device"]), "D0003")


def tag_device_model(events: DataFrame) -> DataFrame:
    """``DN`` + device model when not blank."""
    return _kind(tag_events(events, ["device"]), "DN")


def tag_region(events: DataFrame) -> DataFrame:
    """``ZP`` + province and ``ZC`` + city when not blank."""
    return tag_events(events, ["region"])


def tag_keywords(events: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``K`` + each keyword of trimmed length 3..8 that is not exactly a stop word."""
    return tag_events(events, ["keyword"], stop_words=stop_words)


def tag_districts(events: DataFrame, district_cells: DataFrame) -> DataFrame:
    """``BS`` + each district name of the event's geohash cell."""
    return tag_events(events, ["district"], district_cells=district_cells)


def tag_aliases(events: DataFrame) -> DataFrame:
    """Every non-primary device ID of an event, weight 0."""
    return tag_events(events, ["alias"])


def tag_custom(events: DataFrame, rule: Column) -> DataFrame:
    """Tags of a caller-defined family: ``rule`` gives ``array<struct<tag, weight>>`` per event."""
    return tag_events(events, [], custom_rules=[rule])
