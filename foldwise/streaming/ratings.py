"""Streaming jobs for the rating feed and raw rating lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.functions.numeric import utc_date
from foldwise.models.bias import DEFAULT_LAM, BiasModel, MovieEffects, movie_totals
from foldwise.operators.joins import lookup
from foldwise.operators.profiling import contained_tags
from foldwise.plans.ratings.profile import MAIN_GENRES
from foldwise.plans.ratings.splits import read_usable_ratings
from foldwise.sources.datasets import usable_ratings
from foldwise.sources.delimited import RATING_FIELDS, parse_records
from foldwise.sources.outputs import Run
from foldwise.sources.tables import read_table, stream_table
from foldwise.sources.versioned import KeyedTable
from foldwise.streaming.runner import (
    append_to_table,
    run_foreach_batch,
    deduplicate_stream,
)


def _deduplicate_dated_events(feed: DataFrame, *columns: str) -> DataFrame:
    event_date = utc_date(F.col("rated_at")).alias("rated_on")
    events = feed.where(F.col("rated_at").isNotNull()).select(
        "event_id", event_date, *columns
    )
    return deduplicate_stream(events, "event_id")


def stream_rating_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse incoming rating lines and append them exactly once to the typed table ``ratings``."""
    run = Run.open(spark, "stream_rating_ingest", out_dir)
    parsed = parse_records(stream_table(spark, data_dir, "rating_lines"), RATING_FIELDS)
    return append_to_table(parsed, run, "ratings")


def stream_movie_effects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each movie's rating count, mean and regularized effect from the feed.

    Only movies with new events are upserted into ``movie_totals``. Effects are computed at read
    time, so they all use the latest global mean.
    """
    run = Run.open(spark, "stream_movie_effects", out_dir)
    schema = "movie_id bigint, n_ratings bigint, rating_sum double"
    table = KeyedTable(spark, run.path("movie_totals"), schema, ["movie_id"])
    feed = usable_ratings(stream_table(spark, data_dir, "rating_feed"))
    events = deduplicate_stream(
        feed.select("event_id", "movie_id", "rating"), "event_id"
    )
    run_foreach_batch(movie_totals(events), run, table.upsert)

    effects = MovieEffects.from_totals(table.read())
    mean_rating = (F.col("rating_sum") / F.col("n_ratings")).alias("mean_rating")
    b_i = effects.effect(DEFAULT_LAM).alias("b_i")
    return effects.totals.select("movie_id", "n_ratings", mean_rating, b_i)


def stream_genre_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count feed events per UTC day and main genre. Late events update ``daily_counts``."""
    run = Run.open(spark, "stream_genre_counts", out_dir)
    schema = "rated_on date, genre string, n_ratings bigint"
    table = KeyedTable(spark, run.path("daily_counts"), schema, ["rated_on", "genre"])
    tags = contained_tags(F.col("genres"), MAIN_GENRES).alias("tags")
    movies = read_table(spark, data_dir, "movies").select("movie_id", tags)

    def update_counts(events: DataFrame, batch_id: int) -> None:
        tagged = lookup(events, movies, "movie_id", "inner").withColumn(
            "genre", F.explode("tags")
        )
        table.add(
            tagged.groupBy(*table.keys).agg(F.count("*").alias("n_ratings")), batch_id
        )

    feed = stream_table(spark, data_dir, "rating_feed")
    run_foreach_batch(_deduplicate_dated_events(feed, "movie_id"), run, update_counts)
    return table.read()


def stream_daily_rmse(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score incoming ratings with a fixed bias model and track its RMSE per UTC day.

    The ``model`` is fitted once on historical ratings and reused across restarts. Events for unseen
    users or movies are counted as cold starts. Late events update ``daily_errors``.
    """
    run = Run.open(spark, "stream_daily_rmse", out_dir)
    train_df = read_usable_ratings(spark, data_dir)
    model = run.saved("model", BiasModel, lambda: BiasModel.fit(train_df))
    schema = "rated_on date, n_cold bigint, n_scored bigint, squared_error double"
    table = KeyedTable(spark, run.path("daily_errors"), schema, ["rated_on"])
    error = F.col("rating") - F.col("prediction")
    agg_exprs = (
        F.count_if(error.isNull()).alias("n_cold"),
        F.count(error).alias("n_scored"),
        F.sum(error * error).alias("squared_error"),
    )

    def score_batch(events: DataFrame, batch_id: int) -> None:
        table.add(model.transform(events).groupBy("rated_on").agg(*agg_exprs), batch_id)

    feed = usable_ratings(stream_table(spark, data_dir, "rating_feed"))
    run_foreach_batch(
        _deduplicate_dated_events(feed, "user_id", "movie_id", "rating"),
        run,
        score_batch,
    )
    rmse = F.sqrt(F.try_divide("squared_error", "n_scored")).alias("rmse")
    return table.read().select("rated_on", "n_cold", "n_scored", rmse)
