"""Reference SQL (DuckDB dialect) for the word-index sequence job; used by the tests."""

from lexiflow.functions.text import FILTER_SPLIT_PATTERN
from lexiflow.plans.text_sql import UNIQUE_REVIEWS, _q, unicode_lower

PADDED_REVIEW_SEQUENCES_SQL = UNIQUE_REVIEWS + """,
t AS (SELECT review_id, coalesce(list_filter(regexp_split_to_array(""" + unicode_lower("review") + ", " + _q(FILTER_SPLIT_PATTERN) + """),
             lambda x: x <> ''), []) AS toks FROM r),
o AS (SELECT review_id, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS pos FROM t),
idx AS (SELECT token, row_number() OVER (ORDER BY count(*) DESC, min({'r': review_id, 'p': pos})) AS token_id
        FROM o GROUP BY token),
ids AS (SELECT review_id, list(token_id::INT ORDER BY pos) AS ids FROM o JOIN idx USING (token) GROUP BY review_id),
k AS (SELECT t.review_id, len(t.toks)::INT AS n_tokens, coalesce(ids.ids, []::INT[]) AS ids FROM t LEFT JOIN ids USING (review_id)),
kept AS (SELECT review_id, n_tokens, list_slice(ids, greatest(len(ids) - 127, 1), len(ids)) AS ids FROM k)
SELECT review_id, n_tokens, list_concat(list_resize([]::INT[], 128 - len(ids), 0), ids) AS ids FROM kept"""
