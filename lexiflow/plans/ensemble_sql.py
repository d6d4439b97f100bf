"""Reference SQL (DuckDB dialect) restating what the score-table and training-log jobs return.

Each constant reads the input tables as views under their own names. They are used by the test suite to
check the Spark jobs; they are not how the jobs run.
"""

_SCORE_MATRIX = """
s AS (SELECT * FROM fold_scores WHERE model IN ('lr_cnt','lr_tfidf','lr_lemma','rf_lsa','mlp_lsa')
      QUALIFY row_number() OVER (PARTITION BY review_id, model ORDER BY pred NULLS LAST) = 1),
r AS (SELECT *, CASE WHEN pred IS NOT NULL THEN
        rank() OVER (PARTITION BY model, pred IS NULL ORDER BY pred)
        + (count(*) OVER (PARTITION BY model, pred) - 1) / 2.0 END AS rk FROM s),
m AS (SELECT review_id,
        coalesce(max(kfold) FILTER (WHERE model='lr_cnt'), max(kfold) FILTER (WHERE model='lr_tfidf'),
                 max(kfold) FILTER (WHERE model='lr_lemma'), max(kfold) FILTER (WHERE model='rf_lsa'),
                 max(kfold) FILTER (WHERE model='mlp_lsa'))::INT AS kfold,
        coalesce(max(sentiment) FILTER (WHERE model='lr_cnt'), max(sentiment) FILTER (WHERE model='lr_tfidf'),
                 max(sentiment) FILTER (WHERE model='lr_lemma'), max(sentiment) FILTER (WHERE model='rf_lsa'),
                 max(sentiment) FILTER (WHERE model='mlp_lsa'))::INT AS label,
        max(pred) FILTER (WHERE model='lr_cnt') AS a, max(pred) FILTER (WHERE model='lr_tfidf') AS b,
        max(pred) FILTER (WHERE model='lr_lemma') AS c, max(pred) FILTER (WHERE model='rf_lsa') AS d,
        max(pred) FILTER (WHERE model='mlp_lsa') AS e,
        max(rk) FILTER (WHERE model='lr_cnt') AS ra, max(rk) FILTER (WHERE model='lr_tfidf') AS rb,
        max(rk) FILTER (WHERE model='lr_lemma') AS rc, max(rk) FILTER (WHERE model='rf_lsa') AS rd,
        max(rk) FILTER (WHERE model='mlp_lsa') AS re
      FROM r GROUP BY review_id)
"""

BLEND_MEAN_SQL = "WITH " + _SCORE_MATRIX + """
SELECT review_id, kfold, label, (a + b + c + d + e) / 5.0 AS score FROM m"""

BLEND_WEIGHTED_SQL = "WITH " + _SCORE_MATRIX + """
SELECT review_id, kfold, label, (2.0*a + 3.0*b + 1.5*c + 1.0*d + 1.5*e) / 9.0 AS score FROM m"""

BLEND_RANK_SQL = "WITH " + _SCORE_MATRIX + """
SELECT review_id, kfold, label, (ra + rb + rc + rd + re) / 5.0 AS score FROM m"""

BLEND_RANK_WEIGHTED_SQL = "WITH " + _SCORE_MATRIX + """
SELECT review_id, kfold, label, (2.0*ra + 1.5*rb + 1.5*rc + 1.0*rd + 3.0*re) / 9.0 AS score FROM m"""

BLEND_REPORT_SQL = "WITH " + _SCORE_MATRIX + """,
l AS (
  SELECT review_id, label, 'lr_cnt' AS method, a AS score FROM m UNION ALL
  SELECT review_id, label, 'lr_tfidf', b FROM m UNION ALL
  SELECT review_id, label, 'lr_lemma', c FROM m UNION ALL
  SELECT review_id, label, 'rf_lsa', d FROM m UNION ALL
  SELECT review_id, label, 'mlp_lsa', e FROM m UNION ALL
  SELECT review_id, label, 'mean', (a + b + c + d + e) / 5.0 FROM m UNION ALL
  SELECT review_id, label, 'weighted', (2.0*a + 3.0*b + 1.5*c + 1.0*d + 1.5*e) / 9.0 FROM m UNION ALL
  SELECT review_id, label, 'rank', (ra + rb + rc + rd + re) / 5.0 FROM m UNION ALL
  SELECT review_id, label, 'weighted_rank', (2.0*ra + 1.5*rb + 1.5*rc + 1.0*rd + 3.0*re) / 9.0 FROM m),
k AS (SELECT *, rank() OVER (PARTITION BY method ORDER BY score)
              + (count(*) OVER (PARTITION BY method, score) - 1) / 2.0 AS rk
      FROM l WHERE score IS NOT NULL)
SELECT method, count(*) AS n,
  CASE WHEN method IN ('rank', 'weighted_rank') THEN NULL
       ELSE avg(CASE WHEN (CASE WHEN score > 0.5 THEN 1 ELSE 0 END) = label THEN 1.0 ELSE 0.0 END) END AS accuracy,
  CASE WHEN sum(label) > 0 AND sum(1 - label) > 0 THEN
    (sum(rk) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2.0) / (sum(label) * sum(1 - label))
  END AS auc
FROM k GROUP BY method"""

_UNIQUE_SCORED = """
s AS (SELECT * FROM fold_scores QUALIFY row_number() OVER (PARTITION BY review_id, model ORDER BY pred NULLS LAST) = 1),
p AS (SELECT * FROM s WHERE pred IS NOT NULL)
"""

MODEL_FOLD_REPORT_SQL = "WITH " + _UNIQUE_SCORED + """,
f AS (SELECT *, rank() OVER (PARTITION BY model, kfold ORDER BY pred)
              + (count(*) OVER (PARTITION BY model, kfold, pred) - 1) / 2.0 AS rk FROM p),
o AS (SELECT *, rank() OVER (PARTITION BY model ORDER BY pred)
              + (count(*) OVER (PARTITION BY model, pred) - 1) / 2.0 AS rk FROM p)
SELECT model, kfold, count(*) AS n,
  avg(CASE WHEN (CASE WHEN pred > 0.5 THEN 1 ELSE 0 END) = sentiment THEN 1.0 ELSE 0.0 END) AS accuracy,
  CASE WHEN sum(sentiment) > 0 AND sum(1 - sentiment) > 0 THEN
    (sum(rk) FILTER (WHERE sentiment = 1) - sum(sentiment) * (sum(sentiment) + 1) / 2.0)
    / (sum(sentiment) * sum(1 - sentiment)) END AS auc
FROM f GROUP BY model, kfold
UNION ALL
SELECT model, NULL::INT AS kfold, count(*) AS n,
  avg(CASE WHEN (CASE WHEN pred > 0.5 THEN 1 ELSE 0 END) = sentiment THEN 1.0 ELSE 0.0 END) AS accuracy,
  CASE WHEN sum(sentiment) > 0 AND sum(1 - sentiment) > 0 THEN
    (sum(rk) FILTER (WHERE sentiment = 1) - sum(sentiment) * (sum(sentiment) + 1) / 2.0)
    / (sum(sentiment) * sum(1 - sentiment)) END AS auc
FROM o GROUP BY model"""

AVERAGE_RANK_SQL = """
WITH s AS (SELECT * FROM fold_scores QUALIFY row_number() OVER (PARTITION BY review_id, model ORDER BY pred NULLS LAST) = 1)
SELECT review_id, model, pred,
  CASE WHEN pred IS NOT NULL THEN rank() OVER (PARTITION BY model, pred IS NULL ORDER BY pred)
       + (count(*) OVER (PARTITION BY model, pred) - 1) / 2.0 END AS rank
FROM s"""

BINARY_LOG_LOSS_SQL = "WITH " + _UNIQUE_SCORED + """,
z AS (SELECT model, kfold, sentiment::DOUBLE AS y,
        ln(least(greatest(pred, 1e-6), 1 - 1e-6) / (1 - least(greatest(pred, 1e-6), 1 - 1e-6))) AS z FROM p)
SELECT model, kfold, count(*) AS n, avg(greatest(z, 0.0) - z * y + ln(1 + exp(-abs(z)))) AS log_loss
FROM z GROUP BY model, kfold"""

_VALID_LOG = """
v AS (SELECT * FROM fit_history WHERE value IS NOT NULL AND NOT isnan(value))
"""

BEST_CHECKPOINTS_SQL = "WITH " + _VALID_LOG + """,
e AS (SELECT run_id, epoch, arg_max(value, (logged_at, -value)) AS value
      FROM v WHERE metric = 'valid_loss' GROUP BY run_id, epoch)
SELECT run_id, epoch, value,
  coalesce(value < min(value) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           true) AS improved
FROM e"""

EARLY_STOP_EPOCHS_SQL = "WITH " + _VALID_LOG + """,
e AS (SELECT run_id, epoch, arg_max(value, (logged_at, value)) AS value
      FROM v WHERE metric = 'valid_acc' GROUP BY run_id, epoch),
f AS (SELECT *, coalesce(value > max(value) OVER (PARTITION BY run_id ORDER BY epoch
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improved FROM e),
g AS (SELECT *, sum(CASE WHEN improved THEN 0 ELSE 1 END) OVER (PARTITION BY run_id ORDER BY epoch) AS bad,
             sum(CASE WHEN improved THEN 1 ELSE 0 END) OVER (PARTITION BY run_id ORDER BY epoch) AS sid FROM f),
h AS (SELECT *, row_number() OVER (PARTITION BY run_id, sid ORDER BY epoch) - 1 AS streak FROM g)
SELECT run_id, min(epoch) FILTER (WHERE bad > 8) AS stop_no_reset, min(epoch) FILTER (WHERE streak > 8) AS stop_reset
FROM h GROUP BY run_id"""

BLOCK_MEANS_SQL = """
WITH t AS (SELECT * FROM fit_history WHERE metric = 'train_loss'),
st AS (SELECT DISTINCT run_id, epoch, step FROM t),
k AS (SELECT run_id, epoch, step, arg_max(value, (logged_at, value)) AS value FROM t
      WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY run_id, epoch, step),
n AS (SELECT st.*, k.value, row_number() OVER (PARTITION BY st.run_id, st.epoch ORDER BY st.step) AS n
      FROM st LEFT JOIN k USING (run_id, epoch, step))
SELECT run_id, epoch, ((n - 1) // 50)::INT AS block, avg(value) AS mean_loss
FROM n GROUP BY run_id, epoch, (n - 1) // 50 HAVING count(value) = 50"""
