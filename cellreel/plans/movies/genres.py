"""Per-genre reports on the stored tables. A rating counts once per distinct genre of its movie."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    regexp_extract,
    sort_array,
    when,
    xxhash64,
    year,
    zeroifnull,
)

from cellreel.functions.dates import utc_month, utc_year
from cellreel.functions.numbers import is_finite
from cellreel.functions.text import trim
from cellreel.operators.pairs import pair_totals
from cellreel.operators.ranking import with_running_totals
from cellreel.plans.movies.common import (
    avg_rating,
    distinct_genres,
    explode_genres,
    aggregate_rating_totals,
    read_movie_tables,
    join_genres,
)

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_PRECISION = 14


def genre_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's mean rating per UTC month and over a rolling 12 calendar months."""
    movies, ratings = read_movie_tables(spark, data_dir)
    month = utc_month("ts").alias("month")
    dated_ratings = ratings.where("ts is not null").select("movie_id", "rating", month)
    monthly_totals = aggregate_rating_totals(
        join_genres(dated_ratings, movies), "genre", "month"
    )
    month_index = year("month") * 12 + F.month("month")
    rolling_window = (
        Window.partitionBy("genre").orderBy(month_index).rangeBetween(-11, 0)
    )
    n_12m = F.sum("n").over(rolling_window)
    return monthly_totals.select(
        "genre",
        "month",
        "n",
        avg_rating(),
        n_12m.alias("n_12m"),
        (F.sum("rating_sum").over(rolling_window) / n_12m).alias("avg_rating_12m"),
    )


def genre_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and cumulative share of each rating value per genre."""
    movies, ratings = read_movie_tables(spark, data_dir)
    per_movie = ratings.where(is_finite("rating")).groupBy("movie_id", "rating").count()
    per_genre = join_genres(per_movie, movies).groupBy("genre", "rating")
    counts = per_genre.agg(F.sum("count").alias("n"))
    return with_running_totals(
        counts, ["genre"], ["rating"], {"up_to": col("n")}
    ).selectExpr(
        "genre",
        "rating",
        "n",
        "n / up_to_total as share",
        "up_to / up_to_total cumulative_share",
    )


def genre_decade_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ratings by genre and release decade, with subtotals that avoid double counting.

    A plain cube would count a rating once per genre in the cross-genre totals. Instead, each movie
    gets one extra row with a null genre, and those totals are computed from the extra rows.
    """
    movies, ratings = read_movie_tables(spark, data_dir)
    rated = movies.join(aggregate_rating_totals(ratings, "movie_id"), "movie_id")
    genres_with_null = array_append(
        coalesce(distinct_genres(), array()), lit(None).cast("string")
    )
    exploded = explode_genres(
        rated.withColumn("decade", release_decade("title")), genres_with_null
    )
    totals = exploded.groupingSets(
        [["genre", "decade"], ["genre"]], "genre", "decade"
    ).agg(
        (grouping("decade") == 0).alias("by_decade"),
        count("*").alias("n_movies"),
        F.sum("n").alias("n"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    by_genre = isnotnull("genre")
    by_decade = col("by_decade")
    level = (
        when(by_genre & by_decade, "genre_decade")
        .when(by_genre, "genre")
        .when(by_decade, "decade")
        .otherwise("all")
    )
    return totals.select(
        level.alias("level"), "genre", "decade", "n_movies", "n", avg_rating()
    )


def genre_pair_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie count, rating count and mean rating for each co-occurring genre pair."""
    movies, ratings = read_movie_tables(spark, data_dir)
    movie_totals = movies.join(
        aggregate_rating_totals(ratings, "movie_id"), "movie_id", "left"
    )
    genre_sets = movie_totals.groupBy(
        sort_array(distinct_genres()).alias("genres")
    ).agg(
        F.min("movie_id").alias("set_id"),
        count("*").alias("n_movies"),
        zeroifnull(F.sum("n")).alias("n"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    memberships = explode_genres(genre_sets, col("genres"))
    pairs = pair_totals(memberships, "genre", ["n_movies", "n", "rating_sum"])
    return pairs.select("genre_a", "genre_b", "n_movies", "n", avg_rating())


def approx_raters_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's distinct rater count per UTC year and overall (null year).

    The yearly HyperLogLog sketches are merged for the totals, so the ratings are read once.
    """
    movies, ratings = read_movie_tables(spark, data_dir)
    raters = ratings.dropna(subset=["user_id", "ts"]).select(
        "movie_id", xxhash64("user_id").alias("user"), utc_year("ts").alias("year")
    )
    yearly_sketches = (
        join_genres(raters, movies)
        .groupBy("genre", "year")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("user", SKETCH_PRECISION).alias("users"),
        )
    )
    return yearly_sketches.groupingSets(
        [["genre", "year"], ["genre"]], "genre", "year"
    ).agg(
        F.sum("n").alias("n"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def release_decade(title: Column | str) -> Column:
    """Extract the decade from a title's trailing ``(YYYY)``, or null if there is none."""
    return regexp_extract(trim(title), r"\(([0-9]{3})[0-9]\)\z", 1).try_cast("int") * 10
