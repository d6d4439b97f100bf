"""Reference SQL (DuckDB dialect) restating the translation preparation jobs; used by the tests."""

from lexiflow.functions.text import PUNCT_TOKEN_PATTERN, WS_RUN
from lexiflow.plans.text_sql import UNIQUE_REVIEWS, _q, extract_all, unicode_lower

def _trim(x: str) -> str:
    return "regexp_replace(" + x + ", " + _q("^" + WS_RUN + "|" + WS_RUN + "$") + ", '', 'g')"

_PAIRS = """
d AS (SELECT split, line_no, line FROM parallel_lines WHERE lang = 'de'),
e AS (SELECT split, line_no, line FROM parallel_lines WHERE lang = 'en'),
p AS (SELECT d.split, d.line_no, d.line AS s, e.line AS t FROM d JOIN e USING (split, line_no)
      WHERE """ + _trim("d.line") + " <> '' AND " + _trim("e.line") + """ <> ''),
k AS (SELECT split, line_no, """ + extract_all(unicode_lower("s"), PUNCT_TOKEN_PATTERN) + """ AS st,
             """ + extract_all(unicode_lower("t"), PUNCT_TOKEN_PATTERN) + """ AS tt FROM p)
"""

TRANSLATION_PAIRS_PREPARE_SQL = "WITH " + _PAIRS + """
SELECT split, line_no, list_concat(['<sos>'], list_reverse(st), ['<eos>']) AS src,
       list_concat(['<sos>'], tt, ['<eos>']) AS tgt, (len(st) + 2)::INT AS src_len, (len(tt) + 2)::INT AS tgt_len
FROM k"""

SEQUENCE_VOCABULARY_SQL = "WITH " + _PAIRS + """,
toks AS (SELECT 'de' AS lang, unnest(st) AS token FROM k WHERE split = 'train'
         UNION ALL SELECT 'en', unnest(tt) FROM k WHERE split = 'train'),
c AS (SELECT lang, token, count(*) AS n FROM toks GROUP BY lang, token HAVING count(*) >= 2),
langs AS (SELECT DISTINCT lang FROM toks)
SELECT lang, token, (row_number() OVER (PARTITION BY lang ORDER BY n DESC, token) + 3)::INT AS token_id, n FROM c
UNION ALL
SELECT lang, s.token, s.token_id, NULL::BIGINT FROM langs,
  (VALUES ('<unk>', 0), ('<pad>', 1), ('<sos>', 2), ('<eos>', 3)) AS s(token, token_id)"""

LENGTH_BATCHES_SQL = "WITH " + _PAIRS + """,
l AS (SELECT line_no, (len(st) + 2)::INT AS src_len, (len(tt) + 2)::INT AS tgt_len FROM k WHERE split = 'train')
SELECT line_no, ((row_number() OVER (ORDER BY src_len, tgt_len, line_no) - 1) // 64)::INT AS batch, src_len, tgt_len
FROM l"""

def _round(n: int) -> str:
    """One round of the word table: shares of the target tokens, probabilities, and losses by split."""
    return f""",
z{n} AS (SELECT line_no, e, sum(cf * t) AS z FROM co JOIN t{n - 1} USING (f, e) WHERE split = 'train' GROUP BY line_no, e),
c{n} AS (SELECT f, e, sum(ce * cf * t / z) AS c FROM co JOIN t{n - 1} USING (f, e) JOIN z{n} USING (line_no, e)
       WHERE split = 'train' GROUP BY f, e),
t{n} AS MATERIALIZED (SELECT f, e, c / sum(c) OVER (PARTITION BY f) AS t FROM c{n}),
l{n} AS (SELECT {n} AS round, split, sum(-ce * ln(greatest(p, 1e-12))) / sum(ce) AS loss
       FROM (SELECT split, line_no, e, any_value(ce) AS ce, sum(cf * coalesce(t, 0)) / sum(cf) AS p
             FROM co LEFT JOIN t{n} USING (f, e) GROUP BY split, line_no, e) GROUP BY split)"""

TRANSLATION_TRAINING_RUN_SQL = "WITH " + _PAIRS + """,
toks AS (SELECT split, line_no, 'de' AS lang, unnest(st) AS token FROM k WHERE split IN ('train', 'valid')
         UNION ALL SELECT split, line_no, 'en', unnest(tt) FROM k WHERE split IN ('train', 'valid')),
v AS (SELECT lang, token, token AS kept FROM toks WHERE split = 'train' GROUP BY lang, token HAVING count(*) >= 2),
seen AS (SELECT split, line_no, lang, coalesce(kept, '<unk>') AS token FROM toks LEFT JOIN v USING (lang, token)
         UNION ALL SELECT split, line_no, 'de', '<null>' FROM k WHERE split IN ('train', 'valid')),
n AS (SELECT split, line_no, lang, token, count(*)::DOUBLE AS n FROM seen GROUP BY ALL),
co AS MATERIALIZED (SELECT s.split, s.line_no, s.token AS f, g.token AS e, s.n AS cf, g.n AS ce
                    FROM n s JOIN n g ON s.split = g.split AND s.line_no = g.line_no AND s.lang = 'de' AND g.lang = 'en'),
t0 AS (SELECT DISTINCT f, e, 1::DOUBLE AS t FROM co WHERE split = 'train')""" + "".join(map(_round, range(1, 11))) + """,
r AS (SELECT round, max(loss) FILTER (split = 'train') AS train_loss, max(loss) FILTER (split = 'valid') AS valid_loss
      FROM (""" + " UNION ALL ".join(f"SELECT * FROM l{n}" for n in range(1, 11)) + """) GROUP BY round)
SELECT round, train_loss, exp(train_loss) AS train_ppl, valid_loss, exp(valid_loss) AS valid_ppl,
       valid_loss IS NOT NULL AND coalesce(valid_loss < min(valid_loss) OVER (
           ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1e-9, true) AS saved
FROM r"""

DATASET_SUMMARY_SQL = UNIQUE_REVIEWS.replace("WITH ", "WITH " + _PAIRS + ",\n", 1) + """,
rows AS (
  SELECT 'reviews' AS dataset, lower(""" + _trim("sentiment") + """) AS part, NULL AS side,
         coalesce(""" + extract_all(unicode_lower("review"), PUNCT_TOKEN_PATTERN) + """, []) AS toks FROM r
  UNION ALL SELECT 'pairs', split, 'de', st FROM k
  UNION ALL SELECT 'pairs', split, 'en', tt FROM k),
sizes AS (SELECT dataset, part, side, count(*) AS n_rows, sum(len(toks)) AS n_tokens FROM rows GROUP BY ALL),
dist AS (SELECT dataset, part, side, count(DISTINCT tok) AS n_distinct_tokens
         FROM (SELECT dataset, part, side, unnest(toks) AS tok FROM rows) GROUP BY ALL)
SELECT s.dataset, s.part, s.side, s.n_rows, coalesce(s.n_tokens, 0)::BIGINT AS n_tokens,
       coalesce(d.n_distinct_tokens, 0)::BIGINT AS n_distinct_tokens
FROM sizes s LEFT JOIN dist d ON s.dataset = d.dataset AND s.part IS NOT DISTINCT FROM d.part
                             AND s.side IS NOT DISTINCT FROM d.side"""
