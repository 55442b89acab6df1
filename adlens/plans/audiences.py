"""Jobs on what ads and apps reach, and on when devices are in use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlens.operators import audiences as A
from adlens.operators import timelines as T
from adlens.operators.identity import identity_components
from adlens.plans.inputs import ad_log


def click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click with the latest earlier display of its advertiser on the same device."""
    return T.click_attribution(ad_log(spark, tables_dir))


def device_sessions(spark: SparkSession, tables_dir: str, gap: int = 30) -> DataFrame:
    """Each device's visits; ``gap`` minutes without an event end one."""
    return T.device_sessions(ad_log(spark, tables_dir), gap)


def advertiser_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Displays, clicks and payment per advertiser, with the devices and persons reached."""
    log = ad_log(spark, tables_dir)
    return A.advertiser_reach(log, identity_components(log))


def exposure_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many persons saw an advertiser's ads once, twice and so on, and how many clicked."""
    log = ad_log(spark, tables_dir)
    return A.exposure_frequency(log, identity_components(log))


def audience_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons by the day they were first seen and the days they came back."""
    log = ad_log(spark, tables_dir)
    return A.audience_retention(log, identity_components(log))


def audience_overlap(spark: SparkSession, tables_dir: str, min_share: float = 0.005) -> DataFrame:
    """Pairs of apps with at least ``min_share`` of all users in common."""
    return A.audience_overlap(ad_log(spark, tables_dir), min_share)
