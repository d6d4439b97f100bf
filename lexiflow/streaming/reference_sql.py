"""Reference SQL (DuckDB dialect) for the final tables of the streaming jobs; used by the tests."""

from lexiflow.functions.text import PUNCT_TOKEN_PATTERN
from lexiflow.plans.feature_sql import LABEL
from lexiflow.plans.text_sql import LOWER, UNIQUE_REVIEWS, extract_all

REVIEW_INGEST_UPSERT_SQL = UNIQUE_REVIEWS + (
    "SELECT review_id, movie_id, user_id, review, " + LABEL + " AS label, rating, posted_at, ingested_at FROM r")

STREAMING_MOVIE_SENTIMENT_SQL = UNIQUE_REVIEWS + """,
l AS (SELECT movie_id, rating, """ + LABEL + """ AS label FROM r)
SELECT movie_id, count(*) AS n_reviews, count(*) FILTER (WHERE label = 1) AS n_positive,
       count(*) FILTER (WHERE label = 0) AS n_negative, avg(rating) AS mean_rating
FROM l GROUP BY movie_id"""

STREAMING_TOKEN_COUNTS_SQL = UNIQUE_REVIEWS + """,
t AS (SELECT review_id, unnest(coalesce(""" + extract_all(LOWER, PUNCT_TOKEN_PATTERN) + """, [])) AS token FROM r)
SELECT token, count(*) AS n, count(DISTINCT review_id) AS docs FROM t GROUP BY token"""
