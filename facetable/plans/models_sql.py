"""Reference SQL (DuckDB dialect) for the model jobs, over the dataset tables
registered as views under their names."""

from facetable.plans.datasets_sql import TRAINING_MANIFEST_SQL

# Per sample: the latest usable (non-null, NaN-free) vector, smallest on a tie.
_LATEST_VECTOR = """
latest AS (
  SELECT sample_id, vector FROM (
    SELECT sample_id, vector, row_number() OVER (PARTITION BY sample_id ORDER BY extracted_at DESC, vector ASC) AS rn
    FROM features WHERE vector IS NOT NULL AND len(list_filter(vector, lambda x: isnan(x))) = 0
  ) WHERE rn = 1
),
hd AS (SELECT DISTINCT ON (model_id, class_idx) model_id, class_idx, weights, bias FROM heads),
"""

LATEST_FEATURES_SQL = """
SELECT sample_id, model_id, vector, extracted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY sample_id, model_id ORDER BY extracted_at DESC, vector ASC) AS rn
  FROM features WHERE vector IS NOT NULL AND len(list_filter(vector, lambda x: isnan(x))) = 0
) WHERE rn = 1
"""

SCORE_FEATURES_SQL = "WITH " + _LATEST_VECTOR + """
lg AS (
  SELECT l.sample_id, h.model_id AS head_id, h.class_idx,
    list_inner_product(CAST(h.weights AS DOUBLE[]), CAST(l.vector AS DOUBLE[])) + CAST(h.bias AS DOUBLE) AS logit
  FROM latest l CROSS JOIN hd h WHERE len(l.vector) = len(h.weights)
),
arr AS (SELECT sample_id, head_id, list(logit ORDER BY class_idx) AS logits FROM lg GROUP BY sample_id, head_id)
SELECT sample_id, head_id, logits, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS pred FROM arr
"""

HEAD_QUALITY_SQL = f"""
WITH m AS ({TRAINING_MANIFEST_SQL}),
sc AS ({SCORE_FEATURES_SQL}),
j AS (SELECT sc.head_id, m.split, m.label, sc.pred FROM m JOIN sc USING (sample_id)),
cm AS (SELECT head_id, split, label, pred, count(*) AS n FROM j GROUP BY ALL),
cls AS (
  SELECT head_id, split, label AS class, n AS sup, CASE WHEN label = pred THEN n ELSE 0 END AS tp, 0 AS prd FROM cm
  UNION ALL SELECT head_id, split, pred, 0, 0, n FROM cm
),
pc AS (SELECT head_id, split, class, sum(sup) AS sup, sum(tp) AS tp, sum(prd) AS prd FROM cls GROUP BY ALL),
mac AS (SELECT head_id, split, avg(2 * tp / (2 * tp + (prd - tp) + (sup - tp))) AS macro_f1 FROM pc GROUP BY ALL),
acc AS (
  SELECT head_id, split, count(*)::BIGINT AS n, avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
  FROM j GROUP BY ALL
)
SELECT acc.head_id, acc.split, acc.n, acc.accuracy, mac.macro_f1 FROM acc JOIN mac USING (head_id, split)
"""

EVAL_SUBMISSION_SQL = f"""
WITH sc AS ({SCORE_FEATURES_SQL})
SELECT m.row_idx, m.ImageID, sc.pred AS ans
FROM eval_manifest m
LEFT JOIN sc ON sc.sample_id = 'eval/images/' || regexp_replace(m.ImageID, '^\\s+|\\s+$', '', 'g') AND sc.head_id = 'head-lin-a'
"""

UPSERT_PREDICTIONS_SQL = """
WITH t AS (
  SELECT sample_id, run_id, logged_at, list_position(logits, list_max(logits)) - 1 AS pred
  FROM scores WHERE phase = 'test' AND len(list_filter(logits, lambda x: isnan(x))) = 0
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY logged_at DESC, run_id DESC, pred DESC) AS rn FROM t
  ) WHERE rn = 1
)
SELECT m.row_idx, m.ImageID, CAST(CASE WHEN w.run_id IS NOT NULL THEN w.pred ELSE m.ans END AS INTEGER) AS ans,
  w.run_id AS source_run_id
FROM eval_manifest m
LEFT JOIN w ON w.sample_id = 'eval/images/' || regexp_replace(m.ImageID, '^\\s+|\\s+$', '', 'g')
"""

INGEST_EVAL_MANIFEST_SQL = """
WITH m AS (
  SELECT row_idx, ImageID, regexp_replace(ImageID, '^\\s+|\\s+$', '', 'g') AS image_id, ans FROM eval_manifest
), f AS (
  SELECT DISTINCT substr(path, length('file:/mnt/face_mask/input/eval/images/') + 1) AS image_id FROM image_files
  WHERE length > 0 AND starts_with(path, 'file:/mnt/face_mask/input/eval/images/')
), first AS (SELECT image_id, min(row_idx) AS first_idx FROM m GROUP BY image_id)
SELECT m.row_idx, m.ImageID, m.image_id, (f.image_id IS NOT NULL) AS has_file, (m.row_idx > first.first_idx) AS repeat, m.ans
FROM m LEFT JOIN f USING (image_id) LEFT JOIN first USING (image_id)
"""

FEATURES_WITHOUT_VECTOR_SQL = """
SELECT DISTINCT sample_id, model_id FROM features f
WHERE NOT EXISTS (
  SELECT 1 FROM features u WHERE u.sample_id = f.sample_id AND u.model_id = f.model_id
    AND u.vector IS NOT NULL AND len(list_filter(u.vector, lambda x: isnan(x))) = 0
)
"""

IMAGE_QUARANTINE_SQL = """
SELECT origin, height, width, nChannels, mode, 'undecodable or inconsistent image' AS reason FROM images
WHERE NOT coalesce(height > 0 AND width > 0 AND nChannels IN (1, 3, 4) AND octet_length(data) = height * width * nChannels, false)
"""

EVAL_MANIFEST_REPORT_SQL = f"""
WITH m AS ({INGEST_EVAL_MANIFEST_SQL})
SELECT 'line without file' AS kind, row_idx, image_id FROM m WHERE NOT has_file
UNION ALL SELECT 'repeated line', row_idx, image_id FROM m WHERE repeat
UNION ALL
SELECT 'image without line', CAST(NULL AS BIGINT), substr(path, length('file:/mnt/face_mask/input/eval/images/') + 1)
FROM image_files
WHERE length > 0 AND starts_with(path, 'file:/mnt/face_mask/input/eval/images/')
  AND substr(path, length('file:/mnt/face_mask/input/eval/images/') + 1) NOT IN (SELECT image_id FROM m)
"""
