"""Ingest filters: tracked terms, location boxes and the place check.

Every operator here is a per-row expression, so it runs unchanged on a batch
DataFrame or on a streaming one, and fuses into the scan's codegen stage.
"""

import json
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlane.functions.geo import Box, located_in_box, match_via
from postlane.functions.text import word_tokens

MISSING_PLACE = "missing_place"
_BOXES = "array<struct<box_id bigint, west double, south double, east double, north double>>"


def _terms_array(terms: list) -> Column:
    """The terms as one constant, however many there are."""
    return F.from_json(F.lit(json.dumps(sorted(set(terms)))), "array<string>")


def _boxes_array(boxes: list) -> Column:
    """The boxes as one constant, however many there are."""
    return F.from_json(F.lit(json.dumps([asdict(b) for b in boxes])), _BOXES)


def matched_terms(text: Column, terms: list) -> Column:
    """Distinct normalised terms found as whole tokens of the text, ascending.

    ``terms`` are already normalised (see sources.tables.active_terms).  Null
    text gives an empty array.
    """
    tokens = F.coalesce(word_tokens(text), F.array().cast("array<string>"))
    return F.array_sort(F.array_intersect(_terms_array(terms), tokens))


def matches_any_term(text: Column, terms: list) -> Column:
    return F.coalesce(F.arrays_overlap(word_tokens(text), _terms_array(terms)), F.lit(False))


def matched_boxes(geo: Column, place: Column, boxes: list) -> Column:
    """Ids of the boxes a status lies in (point first, else place box)."""
    hits = F.filter(_boxes_array(boxes), lambda b: located_in_box(geo, place, b))
    return F.transform(hits, lambda b: b["box_id"])


def in_any_box(geo: Column, place: Column, boxes: list) -> Column:
    return F.exists(_boxes_array(boxes), lambda b: located_in_box(geo, place, b))


def filter_tracked_terms(statuses: DataFrame, terms: list) -> DataFrame:
    """Statuses whose text holds a tracked term as a whole word, with the terms found."""
    return (statuses.select("id", "received_at", matched_terms(F.col("text"), terms).alias("terms"))
            .where(F.size("terms") > 0))


def filter_in_box(statuses: DataFrame, box: Box) -> DataFrame:
    """Statuses in one box, with how they matched ('point' or 'place')."""
    return (statuses.select("id", "received_at", match_via(F.col("geo"), F.col("place"), box).alias("via"))
            .where(F.col("via").isNotNull()))


def term_or_box_flags(statuses: DataFrame, terms: list, boxes: list) -> DataFrame:
    """Adds by_term and by_box (never null) to each status."""
    return (statuses
            .withColumn("by_term", matches_any_term(F.col("text"), terms))
            .withColumn("by_box", in_any_box(F.col("geo"), F.col("place"), boxes)))


def filter_terms_or_box(statuses: DataFrame, terms: list, boxes: list) -> DataFrame:
    """Statuses matching a term OR a box; a status matching both stays one row."""
    return term_or_box_flags(statuses, terms, boxes).where(F.col("by_term") | F.col("by_box"))


def place_decision(statuses: DataFrame) -> DataFrame:
    """Adds accepted (place present) and reason ('missing_place' or null)."""
    has_place = F.col("place").isNotNull()
    return (statuses.withColumn("accepted", has_place)
            .withColumn("reason", F.when(~has_place, F.lit(MISSING_PLACE))))
