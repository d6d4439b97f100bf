"""Reference SQL (DuckDB dialect) restating the vocabulary and feature jobs; used by the tests."""

from lexiflow.functions.text import PUNCT_TOKEN_PATTERN, WS_RUN
from lexiflow.plans.text_sql import LOWER, UNIQUE_REVIEWS, _q, extract_all

LABEL = ("CASE lower(regexp_replace(sentiment, " + _q("^" + WS_RUN + "|" + WS_RUN + "$")
         + ", '', 'g')) WHEN 'positive' THEN 1 WHEN 'negative' THEN 0 END")

TOKENS = "coalesce(" + extract_all(LOWER, PUNCT_TOKEN_PATTERN) + ", [])"

_VOCAB = UNIQUE_REVIEWS + """,
c AS (SELECT *, """ + LABEL + """ AS label, """ + TOKENS + """ AS tokens FROM r),
c2 AS (SELECT * FROM c WHERE label IS NOT NULL),
o AS (SELECT review_id, unnest(tokens) AS term FROM c2),
t AS (SELECT term, count(*) AS n FROM o GROUP BY term ORDER BY n DESC, term LIMIT 750),
v AS (SELECT term, n, (row_number() OVER (ORDER BY term) - 1)::INT AS term_id FROM t),
cnt AS (SELECT review_id, term_id, count(*) AS n FROM o JOIN v USING (term) GROUP BY review_id, term_id)
"""

TERM_VOCABULARY_SQL = _VOCAB + "SELECT term, n, term_id FROM v"

COUNT_VECTORS_SQL = _VOCAB + "SELECT review_id, term_id, n FROM cnt"

TFIDF_WEIGHTS_SQL = _VOCAB + """,
d AS (SELECT term_id, count(*) AS df FROM cnt GROUP BY term_id),
w AS (SELECT review_id, term_id,
        n * (ln((1 + (SELECT count(*) FROM c2)) / (1.0 + df)) + 1) AS w FROM cnt JOIN d USING (term_id))
SELECT review_id, term_id, w / sqrt(sum(w * w) OVER (PARTITION BY review_id)) AS weight FROM w"""

HOT_MOVIE_TERM_REPORT_SQL = _VOCAB + """,
m AS (SELECT movie_id, unnest(tokens) AS term FROM c),
mc AS (SELECT movie_id, term, count(*) AS n FROM m JOIN v USING (term) GROUP BY movie_id, term),
rk AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY n DESC, term)::INT AS rank FROM mc)
SELECT movie_id, term, n, rank FROM rk WHERE rank <= 20"""

CSV_REVIEW_ROUNDTRIP_SQL = UNIQUE_REVIEWS + "SELECT review_id, review, " + LABEL + " AS label FROM r"
