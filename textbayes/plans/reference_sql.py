"""Reference SQL (DuckDB dialect) for the corpus, packed, saved-model and incoming jobs.

Each constant states, over the input tables registered as views under their own names,
what the matching job returns. Scoring is written in its literal per-token form, so it
checks the sparse form the jobs use. Tests compare every job with its statement here.
"""

# A corpus document: the current row of each path, its label, name, key and text.
CURRENT_DOCUMENTS = r"""
current_files AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS version
        FROM corpus_files)
    WHERE version = 1),
documents AS (
    SELECT path, file_id, raw, n_bytes,
           str_split(path, '/')[-2] AS label,
           str_split(path, '/')[-1] AS doc_name,
           str_split(path, '/')[-2] || ':' || str_split(path, '/')[-1] AS doc_key,
           regexp_replace(regexp_replace(raw, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n', ' ', 'g') AS text
    FROM current_files),
split AS (
    SELECT *, cast(concat('0x', substr(md5('42:' || path), 1, 8)) AS bigint) % 10000 AS bucket
    FROM documents),
sides AS (
    SELECT *, CASE WHEN bucket < 8000 THEN 'train' ELSE 'test' END AS side FROM split)
"""

# Tokens: maximal runs of characters other than space, tab, LF, VT, FF and CR.
TOKEN_PATTERN = r"'[^ \t\n\x0B\f\r]+'"

# The model of the training side: counts, vocabulary size, token totals and classes.
TRAINED_MODEL = rf"""
train_docs AS (SELECT * FROM sides WHERE side = 'train' AND text IS NOT NULL),
train_tokens AS (SELECT label, unnest(regexp_extract_all(text, {TOKEN_PATTERN})) AS term FROM train_docs),
term_counts AS (SELECT label, term, count(*)::BIGINT AS n FROM train_tokens GROUP BY label, term),
doc_counts AS (SELECT label, count(*)::BIGINT AS n_docs FROM train_docs GROUP BY label),
vocab AS (SELECT count(DISTINCT term)::BIGINT AS vocab_size FROM term_counts),
totals AS (SELECT label, sum(n)::BIGINT AS n_tokens, count(*)::BIGINT AS n_terms FROM term_counts GROUP BY label),
n_all AS (SELECT sum(n_docs)::BIGINT AS total FROM doc_counts),
classes AS (
    SELECT d.label, d.n_docs, coalesce(t.n_tokens, 0)::BIGINT AS n_tokens, coalesce(t.n_terms, 0)::BIGINT AS n_terms,
           d.n_docs / n_all.total AS prior, vocab.vocab_size,
           1.0 / (coalesce(t.n_tokens, 0) + vocab.vocab_size) AS unseen_likelihood
    FROM doc_counts d LEFT JOIN totals t USING (label), n_all, vocab)
"""

# Literal scoring of the test side: every token under every candidate class.
TEST_SCORES = rf"""
test_docs AS (SELECT * FROM sides WHERE side = 'test' AND text IS NOT NULL),
candidates AS (SELECT label AS candidate, ln(prior) AS log_prior, n_tokens + vocab_size AS den FROM classes WHERE n_tokens > 0),
test_tokens AS (SELECT path, unnest(regexp_extract_all(text, {TOKEN_PATTERN})) AS term FROM test_docs),
token_parts AS (
    SELECT tt.path, c.candidate, sum(ln((coalesce(tc.n, 0) + 1) / c.den)) AS s
    FROM test_tokens tt CROSS JOIN candidates c
    LEFT JOIN term_counts tc ON tc.label = c.candidate AND tc.term = tt.term
    GROUP BY tt.path, c.candidate),
scores AS (
    SELECT d.path, c.candidate, c.log_prior + coalesce(p.s, 0) AS score
    FROM test_docs d CROSS JOIN candidates c
    LEFT JOIN token_parts p ON p.path = d.path AND p.candidate = c.candidate),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY round(score, 6) DESC, candidate) AS rnk FROM scores),
best AS (SELECT path, candidate AS predicted, score FROM ranked WHERE rnk = 1),
predictions AS (
    SELECT s.path, s.label, s.doc_key, s.doc_name, b.predicted, b.score
    FROM sides s LEFT JOIN best b USING (path) WHERE s.side = 'test')
"""

CORPUS_DOCUMENTS_SQL = f"WITH {CURRENT_DOCUMENTS} SELECT path, doc_key, label, doc_name, text FROM documents"
TRAIN_TEST_SPLIT_SQL = f"WITH {CURRENT_DOCUMENTS} SELECT path, label, bucket, side FROM sides"
MODEL_CLASSES_SQL = f"WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL} SELECT * FROM classes"
CLASS_DOC_COUNTS_SQL = f"WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL} SELECT label, n_docs FROM doc_counts"
CLASS_TERM_COUNTS_SQL = f"WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL} SELECT label, term, n FROM term_counts"
VOCABULARY_SQL = f"WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL} SELECT DISTINCT term FROM term_counts"
VOCABULARY_SIZE_SQL = f"WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL} SELECT vocab_size FROM vocab"
CLASS_TOKEN_TOTALS_SQL = f"WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL} SELECT label, n_tokens FROM totals"
CLASS_PRIORS_SQL = f"WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL} SELECT label, n_docs, prior FROM classes"
TERM_LIKELIHOODS_SQL = f"""WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL}
SELECT tc.label, tc.term, tc.n, (tc.n + 1) / (c.n_tokens + c.vocab_size) AS likelihood
FROM term_counts tc JOIN classes c USING (label)"""
DOC_CLASS_SCORES_SQL = f"WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL}, {TEST_SCORES} SELECT path, candidate, score FROM scores"
PREDICTIONS_SQL = f"WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL}, {TEST_SCORES} SELECT path, predicted, score FROM predictions"
TRAIN_AND_CLASSIFY_SQL = f"WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL}, {TEST_SCORES} SELECT path, label, predicted FROM predictions"
HOLDOUT_ACCURACY_SQL = f"""WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL}, {TEST_SCORES}
SELECT count(*)::BIGINT AS n_test, count(predicted)::BIGINT AS n_scored,
       count(*) FILTER (WHERE predicted = label)::BIGINT AS n_correct,
       CASE WHEN count(predicted) > 0 THEN count(*) FILTER (WHERE predicted = label) / count(predicted) END AS accuracy
FROM predictions"""
CONFUSION_MATRIX_SQL = f"""WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL}, {TEST_SCORES}
SELECT label, predicted, count(*)::BIGINT AS n FROM predictions WHERE predicted IS NOT NULL GROUP BY label, predicted"""
PREDICTION_LINES_SQL = f"""WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL}, {TEST_SCORES}
SELECT doc_key || chr(9) || coalesce(predicted, '') AS line FROM predictions"""
BEST_CLASS_SQL = f"""WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL}, {TEST_SCORES}
SELECT path, predicted AS best, score FROM best"""
PREDICT_BY_DOC_NAME_SQL = f"""WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL}, {TEST_SCORES},
named AS (SELECT s.*, d.doc_name FROM scores s JOIN sides d USING (path)),
r AS (SELECT *, row_number() OVER (PARTITION BY doc_name ORDER BY round(score, 6) DESC, candidate) AS k FROM named),
n AS (SELECT doc_name, count(*)::BIGINT AS n_docs FROM test_docs GROUP BY doc_name)
SELECT r.doc_name, r.candidate AS predicted, n.n_docs FROM r JOIN n USING (doc_name) WHERE k = 1"""
NULL_DOCUMENT_GUARD_SQL = f"""WITH {CURRENT_DOCUMENTS}
SELECT path, CASE WHEN text IS NULL THEN 'empty' ELSE 'ok' END AS status FROM documents"""
DOC_KEY_FROM_PATH_SQL = """
SELECT file_id, str_split(path, '/')[-2] AS label, str_split(path, '/')[-1] AS doc_name,
       str_split(path, '/')[-2] || ':' || str_split(path, '/')[-1] AS doc_key
FROM corpus_files"""
LEGACY_LINES = r"""
CASE WHEN raw IS NULL THEN NULL
     WHEN raw = '' THEN ''
     ELSE (SELECT coalesce(string_agg(l || ' ', '' ORDER BY i), '') || 'null '
           FROM (SELECT unnest(ls) AS l, generate_subscripts(ls, 1) AS i
                 FROM (SELECT regexp_split_to_array(regexp_replace(raw, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n') AS ls))
           WHERE i > 1)
END"""
LINES_TO_TEXT_SQL = rf"""
SELECT file_id,
       regexp_replace(regexp_replace(raw, '(\r\n|\r|\n)\z', ''), '\r\n|\r|\n', ' ', 'g') AS text,
       {LEGACY_LINES} AS legacy_text
FROM corpus_files"""
LEGACY_PACK_SQL = rf"""WITH {CURRENT_DOCUMENTS}
SELECT path, doc_key AS key, {LEGACY_LINES} AS legacy_text FROM documents WHERE raw IS NOT NULL"""
PACKED_CORPUS_SQL = f"WITH {CURRENT_DOCUMENTS} SELECT doc_key AS key, text FROM documents WHERE text IS NOT NULL"
TOKENS_SQL = rf"""WITH {CURRENT_DOCUMENTS}
SELECT path, generate_subscripts(t, 1)::BIGINT AS position, unnest(t) AS term
FROM (SELECT path, regexp_extract_all(text, {TOKEN_PATTERN}) AS t FROM documents WHERE text IS NOT NULL)"""
CURRENT_FILES_SQL = """
SELECT path, arg_max(file_id, (modified_at, file_id)) AS file_id, max(modified_at) AS modified_at,
       count(*)::BIGINT AS n_versions, count(DISTINCT coalesce(md5(raw), '<null>')) > 1 AS changed
FROM corpus_files GROUP BY path"""
EXACT_STRATIFIED_SPLIT_SQL = f"""WITH {CURRENT_DOCUMENTS},
r AS (SELECT path, label, row_number() OVER (PARTITION BY label ORDER BY bucket, path)::BIGINT AS rank,
             count(*) OVER (PARTITION BY label) AS n FROM split)
SELECT path, label, rank, CASE WHEN rank <= ceil(0.8 * n) THEN 'train' ELSE 'test' END AS side FROM r"""
SELECT_CLASSES_SQL = f"""WITH {CURRENT_DOCUMENTS}
SELECT label, count(*)::BIGINT AS n_docs FROM documents
WHERE text IS NOT NULL AND label IN (SELECT label FROM class_catalog WHERE taxonomy = 'Country')
GROUP BY label HAVING count(*) >= 10"""
FILE_NAME_COLLISIONS_SQL = f"""WITH {CURRENT_DOCUMENTS}
SELECT doc_name, count(DISTINCT label)::BIGINT AS n_labels, count(*)::BIGINT AS n_docs,
       list_sort(list(DISTINCT label)) AS labels
FROM documents GROUP BY doc_name HAVING count(DISTINCT label) >= 2"""
CORPUS_PROFILE_SQL = rf"""WITH {CURRENT_DOCUMENTS},
t AS (SELECT label, text, n_bytes, CASE WHEN text IS NOT NULL THEN len(regexp_extract_all(text, {TOKEN_PATTERN})) END AS n FROM documents)
SELECT label, count(*)::BIGINT AS n_docs, count(*) FILTER (WHERE text IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE n = 0)::BIGINT AS n_empty, min(n)::BIGINT AS min_tokens, max(n)::BIGINT AS max_tokens,
       avg(n) AS avg_tokens, sum(n_bytes)::BIGINT AS total_bytes
FROM t GROUP BY label"""
TRAIN_TEST_OVERLAP_SQL = f"""WITH {CURRENT_DOCUMENTS}
SELECT te.path, count(*)::BIGINT AS n_train_copies, count(*) FILTER (WHERE tr.label = te.label)::BIGINT AS n_same_label
FROM sides te JOIN sides tr ON te.text = tr.text AND tr.side = 'train'
WHERE te.side = 'test' GROUP BY te.path"""
PATH_LAYOUT_SQL = rf"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id DESC) AS version FROM corpus_files)
SELECT v.file_id, v.path,
       CASE WHEN version > 1 THEN 'superseded'
            WHEN raw IS NULL THEN 'unreadable'
            WHEN c.status IS NULL THEN 'layout'
            WHEN c.status = 'retired' THEN 'retired'
            WHEN len(regexp_extract_all(raw, {TOKEN_PATTERN})) = 0 THEN 'empty'
            ELSE 'ok' END AS issue
FROM v LEFT JOIN class_catalog c
  ON len(str_split(v.path, '/')) = 5 AND str_split(v.path, '/')[1] = '' AND str_split(v.path, '/')[2] = 'corpus'
 AND c.taxonomy = str_split(v.path, '/')[3] AND c.label = str_split(v.path, '/')[4]"""
PACKED_RECORDS = """
records AS (
    SELECT DISTINCT ON (container, record_no) container, record_no, key,
           split_part(key, ':', 1) AS label,
           CASE WHEN strpos(key, ':') > 0 THEN substr(key, strpos(key, ':') + 1) ELSE key END AS doc_name, text
    FROM packed_docs)
"""
PACKED_SCAN_SQL = f"WITH {PACKED_RECORDS} SELECT * FROM records"
DOC_KEY_PARSE_SQL = f"WITH {PACKED_RECORDS} SELECT DISTINCT key, label, doc_name FROM records"
PACKED_KEY_VALIDATION_SQL = f"""WITH {PACKED_RECORDS},
u AS (SELECT key, count(*) AS uses FROM records GROUP BY key)
SELECT container, record_no,
       CASE WHEN len(key) - len(replace(key, ':', '')) = 0 THEN 'no_separator'
            WHEN len(key) - len(replace(key, ':', '')) > 1 THEN 'extra_separator'
            WHEN text IS NULL THEN 'null_text'
            WHEN uses > 1 THEN 'duplicate_key'
            ELSE 'ok' END AS issue
FROM records JOIN u USING (key)"""
LEGACY_PACKED_SQL = f"""WITH {PACKED_RECORDS}
SELECT container, record_no, coalesce(suffix(text, ' null ') OR text = 'null ', false) AS legacy FROM records"""
COUNT_LINES = r"""
parsed AS (
    SELECT model, file, line_no, output, regexp_replace(line, '\r\z', '') AS t FROM model_lines),
fields AS (
    SELECT *, str_split(t, chr(9)) AS f FROM parsed WHERE NOT regexp_matches(t, '^[ \t]*\z')),
term_lines AS (
    SELECT model, file, line_no, f[1] AS label, f[2] AS term, try_cast(f[3] AS BIGINT) AS n
    FROM fields
    WHERE output = 'term_counts' AND len(f) = 3 AND f[1] <> '' AND regexp_matches(f[3], '^[0-9]+\z')
      AND try_cast(f[3] AS BIGINT) IS NOT NULL),
doc_lines AS (
    SELECT model, f[1] AS label, try_cast(f[2] AS BIGINT) AS n
    FROM fields
    WHERE output = 'doc_counts' AND len(f) = 2 AND f[1] <> '' AND regexp_matches(f[2], '^[0-9]+\z')
      AND try_cast(f[2] AS BIGINT) IS NOT NULL)
"""
TERM_COUNTS_SCAN_SQL = f"WITH {COUNT_LINES} SELECT * FROM term_lines"
MERGE_SAVED_TERM_COUNTS_SQL = f"""WITH {COUNT_LINES}
SELECT label, term, sum(n)::BIGINT AS n, count(DISTINCT model)::BIGINT AS n_models FROM term_lines GROUP BY label, term"""
REBUILD_FROM_COUNT_LINES_SQL = f"""WITH {COUNT_LINES},
pairs AS (SELECT model, label, term, sum(n) AS n FROM term_lines GROUP BY ALL),
v AS (SELECT model, count(DISTINCT term)::BIGINT AS vocab_size FROM pairs GROUP BY model)
SELECT model, label, sum(n)::BIGINT AS n_tokens, count(*)::BIGINT AS n_terms, v.vocab_size
FROM pairs JOIN v USING (model) GROUP BY model, label, v.vocab_size"""
INCOMING_MESSAGES = """
messages AS (SELECT DISTINCT ON (msg_id) * FROM incoming_docs)
"""
LATE_ARRIVALS_SQL = f"""WITH {INCOMING_MESSAGES}
SELECT sender, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS n_late,
       floor(max(epoch_us(sent_at) - epoch_us(event_time)) / 1000000)::BIGINT AS max_delay_seconds
FROM messages WHERE epoch_us(sent_at) - epoch_us(event_time) > 3600000000 GROUP BY ALL"""
UNKNOWN_TERM_SHARE_SQL = rf"""WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL},
test_docs AS (SELECT * FROM sides WHERE side = 'test' AND text IS NOT NULL),
tt AS (SELECT path, unnest(regexp_extract_all(text, {TOKEN_PATTERN})) AS term FROM test_docs),
voc AS (SELECT DISTINCT term FROM term_counts),
u AS (SELECT path, count(*) FILTER (WHERE voc.term IS NULL) AS unk FROM tt LEFT JOIN voc USING (term) GROUP BY path)
SELECT d.path, len(regexp_extract_all(d.text, {TOKEN_PATTERN}))::BIGINT AS n_tokens, coalesce(u.unk, 0)::BIGINT AS n_unknown,
       CASE WHEN len(regexp_extract_all(d.text, {TOKEN_PATTERN})) > 0
            THEN coalesce(u.unk, 0) / len(regexp_extract_all(d.text, {TOKEN_PATTERN})) END AS share
FROM test_docs d LEFT JOIN u USING (path)"""
TOP_TERMS_PER_CLASS_SQL = f"""WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL},
r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, term)::BIGINT AS rank FROM term_counts)
SELECT label, rank, term, n FROM r WHERE rank <= 10"""
SORTED_OUTPUT_SQL = f"""WITH {CURRENT_DOCUMENTS}, {TRAINED_MODEL}
SELECT label, term, n, row_number() OVER (ORDER BY label, term)::BIGINT AS position FROM term_counts"""
RUN_COUNTS_SQL = f"""WITH {CURRENT_DOCUMENTS}
SELECT 'doc' AS mode, count(*)::BIGINT AS docs_in, count(*)::BIGINT AS rows_out FROM sides WHERE side = 'test'
UNION ALL
SELECT 'doc_name', count(*)::BIGINT, count(DISTINCT doc_name) FILTER (WHERE text IS NOT NULL)::BIGINT FROM sides WHERE side = 'test'"""
