"""Incident cards, their category links and their geocoded points."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridstats.functions.text import contains_text, incident_day

CARD_ATTRIBUTES = ["createddatetime", "datetime", "addresstext", "applicantlocation"]


def join_category(cards: DataFrame, links: DataFrame) -> DataFrame:
    """Cards with one row per link row of a category; links without a card
    drop out: ``link_id, id`` and the card's columns."""
    return links.select(F.col("id").alias("link_id"), F.col("cardid").alias("id")).join(cards, "id")


def join_geocodes(category_cards: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Attach raw geocoder rows by card id; cards without a geocode drop out."""
    return category_cards.join(geocodes, "id")


def left_join_geocodes(geocodes: DataFrame, cards: DataFrame) -> DataFrame:
    """Every geocoder row, with its card's details when the card exists."""
    c = cards.select(
        F.col("id").alias("card_id"), "createddatetime", "addresstext", "applicantlocation"
    )
    return geocodes.select(F.col("id").alias("geo_id"), "longitude", "latitude").join(
        c, F.col("geo_id") == F.col("card_id"), "left"
    ).select("geo_id", "card_id", "createddatetime", "addresstext", "applicantlocation", "longitude", "latitude")


def semi_join_category(cards: DataFrame, links: DataFrame) -> DataFrame:
    """Cards that have at least one link row, each card once."""
    return cards.join(links.select(F.col("cardid").alias("id")), "id", "left_semi")


def in_city(cards: DataFrame, city: str) -> DataFrame:
    """Cards whose address text contains the city name exactly."""
    return cards.where(contains_text("addresstext", city))


def with_day(cards: DataFrame) -> DataFrame:
    """``id, day``: the calendar day of each card's incident time."""
    return cards.select("id", incident_day("datetime").alias("day"))


def category_points(cards: DataFrame, links: DataFrame, points: DataFrame, attributes=CARD_ATTRIBUTES) -> DataFrame:
    """Points of one category: one row per link row and valid geocode row.

    ``points`` are parsed geocoder rows ``id, x, y``. The three tables meet
    on the card id, so each is shuffled once and the second join reuses the
    first one's partitioning.
    """
    linked = cards.select("id", *attributes).join(links.select(F.col("cardid").alias("id")), "id")
    return linked.join(points, "id").select("id", "x", "y", *attributes)


def tagged_links(links: Mapping[str, DataFrame]) -> DataFrame:
    """Union of category link tables as ``category, cardid``."""
    frames = [df.select(F.lit(name).alias("category"), "cardid") for name, df in links.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def categories_points(cards: DataFrame, links: Mapping[str, DataFrame], points: DataFrame) -> DataFrame:
    """Points of several categories at once: ``category, id, x, y``.

    A card in several categories appears once per category and link row.
    One pass over cards and geocodes serves every category.
    """
    tagged = tagged_links(links).withColumnRenamed("cardid", "id")
    return cards.select("id").join(tagged, "id").join(points, "id").select("category", "id", "x", "y")
