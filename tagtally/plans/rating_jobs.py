"""Jobs over the rating histories (``title_ratings``), some joined to the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtally.operators import history, ratings
from tagtally.plans.catalogue_jobs import catalogue_history, stored_current
from tagtally.plans.tables import publish
from tagtally.sources.tables import read_title_ratings, table_path


def title_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return read_title_ratings(spark, table_path(folder, "title_ratings"))


def ratings_as_of_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with what the catalogue said about its title at the time."""
    return publish(spark, history.ratings_as_of(title_ratings(spark, folder), catalogue_history(spark, folder)), "ratings_as_of")


def adjusted_title_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Title scores corrected for how generous each title's raters are."""
    scores = publish(spark, ratings.latest_scores(title_ratings(spark, folder)), "scores")
    return publish(spark, ratings.adjusted_title_scores(scores), "adjusted_scores")


def user_taste_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Eight audiences by the genres of the titles their users finish; the genre profile of each is written beside them."""
    profiles = publish(spark, ratings.taste_profiles(title_ratings(spark, folder), stored_current(spark, folder)), "profiles")
    segments = publish(spark, ratings.taste_segments(profiles), "segments")
    publish(spark, ratings.segment_profiles(segments), "segment_profiles")
    return segments.select("user_id", "segment", "n_titles")
