"""Reference SQL (DuckDB dialect) for the dataset jobs, over the dataset tables
registered as views under their names. Tests run each statement and compare its
rows with the Spark job of the same name."""

# Labelled candidates: the listing split into tree, folder and file under the root.
_LISTING = """
WITH parts AS (
  SELECT path, length, substr(path, length('file:/mnt/face_mask/input/') + 1) AS rel
  FROM image_files WHERE starts_with(path, 'file:/mnt/face_mask/input/')
), segs AS (
  SELECT *, string_split(rel, '/') AS s FROM parts
)
"""

FILTER_IMAGES_SQL = """
SELECT path, length FROM image_files
WHERE (ends_with(path, 'jpg') OR ends_with(path, 'jpeg') OR ends_with(path, 'png')) AND NOT contains(path, '._')
"""

PARSE_PATHS_SQL = """
WITH f AS (
  SELECT path, string_split(path, '/') AS s FROM image_files
  WHERE (ends_with(path, 'jpg') OR ends_with(path, 'jpeg') OR ends_with(path, 'png')) AND NOT contains(path, '._')
), p AS (
  SELECT path, s[len(s) - 1] AS folder, s[len(s)] AS file, string_split(s[len(s) - 1], '_') AS fl FROM f
), o AS (
  SELECT *, coalesce(len(fl) = 4 AND regexp_matches(fl[4], '^[0-9]+$') AND contains(file, '.'), false) AS ok FROM p
)
SELECT path,
  CASE WHEN ok THEN fl[2] END AS gender,
  CASE WHEN ok THEN CAST(fl[4] AS INTEGER) END AS age,
  CASE WHEN ok THEN regexp_extract(file, '^(.*)\\.[^.]*$', 1) END AS stem,
  ok
FROM o
"""

ENCODE_LABELS_SQL = f"""
WITH pp AS ({PARSE_PATHS_SQL}), c AS (
  SELECT path,
    CASE WHEN gender = 'male' THEN 0 ELSE 1 END AS gender_code,
    CASE WHEN starts_with(stem, 'normal') THEN 2 WHEN starts_with(stem, 'incorrect') THEN 1 ELSE 0 END AS mask_code,
    (age >= 26)::INTEGER + (age >= 58)::INTEGER AS age_band
  FROM pp WHERE ok
)
SELECT path, gender_code, mask_code, age_band, mask_code * 6 + gender_code * 3 + age_band AS label FROM c
"""

PARSE_PROFILES_SQL = """
WITH d AS (SELECT DISTINCT path FROM profiles), f AS (
  SELECT path, string_split(path, '_') AS fl FROM d
), o AS (
  SELECT *, coalesce(len(fl) = 4 AND regexp_matches(fl[4], '^[0-9]+$'), false) AS ok FROM f
)
SELECT path, CASE WHEN ok THEN fl[1] END AS id, CASE WHEN ok THEN fl[2] END AS gender,
  CASE WHEN ok THEN fl[3] END AS race, CASE WHEN ok THEN CAST(fl[4] AS INTEGER) END AS age, ok
FROM o
"""

AGE_BANDS_SQL = f"""
WITH p AS ({PARSE_PROFILES_SQL})
SELECT path, age, (age >= 26)::INTEGER + (age >= 58)::INTEGER AS age_band FROM p WHERE ok
"""

PROFILE_STRATA_SQL = """
SELECT path, gender, age,
  CAST((CASE WHEN gender = 'male' THEN 0 WHEN gender = 'female' THEN 1 END) * 3 + floor(age / 30.0) AS INTEGER) AS stratum
FROM (SELECT DISTINCT path, gender, age FROM profiles)
"""

SELECT_MINORITY_SQL = f"""
WITH p AS ({PARSE_PROFILES_SQL})
SELECT path, age FROM p WHERE ok AND age >= 60
"""

VARIANT_PATHS_SQL = f"""
WITH m AS ({SELECT_MINORITY_SQL}),
fi AS ({FILTER_IMAGES_SQL}),
o AS (
  SELECT path, string_split(substr(path, length('file:/mnt/face_mask/input/') + 1), '/') AS s
  FROM fi WHERE starts_with(path, 'file:/mnt/face_mask/input/')
), orig AS (
  SELECT path, s[3] AS folder, s[4] AS file FROM o WHERE len(s) = 4 AND s[1] = 'train' AND s[2] = 'images'
), v AS (
  SELECT * FROM (VALUES ('HRp45', '60HFRotatep45'), ('HRn45', '60HFRotaten45')) t(variant, tree)
), named AS (
  SELECT o.path, v.variant,
    'file:/mnt/face_mask/input/' || v.tree || '/images/' || o.folder || '/' ||
    CASE WHEN contains(o.file, '.') THEN regexp_extract(o.file, '^(.*)\\.[^.]*$', 1) ELSE o.file END || v.variant || '.' ||
    CASE WHEN contains(o.file, '.') THEN regexp_extract(o.file, '\\.([^.]*)$', 1) ELSE '' END AS out_path
  FROM orig o JOIN m ON o.folder = m.path CROSS JOIN v
)
SELECT n.path, n.variant, n.out_path, (i.path IS NOT NULL) AS exists
FROM named n LEFT JOIN image_files i ON i.path = n.out_path
"""

EXPECTED_IMAGES_SQL = """
SELECT d.path, s.stem, s.stem_pos
FROM (SELECT DISTINCT path FROM profiles WHERE path IS NOT NULL) d
CROSS JOIN (VALUES ('incorrect_mask', 0), ('mask1', 1), ('mask2', 2), ('mask3', 3), ('mask4', 4), ('mask5', 5),
                   ('normal', 6)) s(stem, stem_pos)
"""

RESOLVE_IMAGES_SQL = f"""
WITH e AS ({EXPECTED_IMAGES_SQL}),
{_LISTING.strip().removeprefix('WITH ')},
files AS (SELECT s[3] AS folder, s[4] AS file_name FROM segs WHERE len(s) = 4 AND s[1] = 'train' AND s[2] = 'images')
SELECT e.path, e.stem, min(f.file_name) AS file_name, count(f.file_name)::BIGINT AS n_candidates
FROM e LEFT JOIN files f ON f.folder = e.path AND starts_with(f.file_name, e.stem)
GROUP BY e.path, e.stem
"""

MISSING_IMAGES_REPORT_SQL = f"""
WITH r AS ({RESOLVE_IMAGES_SQL}),
p AS (
  SELECT r.*, list_position(['incorrect_mask', 'mask1', 'mask2', 'mask3', 'mask4', 'mask5', 'normal'], stem) AS pos FROM r
)
SELECT path,
  sum(CASE WHEN n_candidates >= 1 THEN 1 ELSE 0 END)::INTEGER AS n_resolved,
  coalesce(list(stem ORDER BY pos) FILTER (WHERE n_candidates = 0), []) AS missing_stems,
  coalesce(list(stem ORDER BY pos) FILTER (WHERE n_candidates >= 2), []) AS ambiguous_stems
FROM p GROUP BY path HAVING sum(CASE WHEN n_candidates <> 1 THEN 1 ELSE 0 END) > 0
"""

IMAGES_FOR_PROFILES_SQL = f"""
WITH fi AS ({FILTER_IMAGES_SQL}),
o AS (
  SELECT path, string_split(substr(path, length('file:/mnt/face_mask/input/') + 1), '/') AS s
  FROM fi WHERE starts_with(path, 'file:/mnt/face_mask/input/')
)
SELECT path, s[3] AS profile FROM o
WHERE len(s) = 4 AND s[1] = 'train' AND s[2] = 'images' AND s[3] IN (SELECT path FROM profiles WHERE path IS NOT NULL)
"""

LABELLED_FILES_SQL = f"""
{_LISTING},
cand AS (
  SELECT path, rel AS sample_id, s[3] AS profile, s[4] AS file,
    CASE s[1] WHEN 'train' THEN 'orig' WHEN '60HFRotatep45' THEN 'HRp45' WHEN '60HFRotaten45' THEN 'HRn45' END AS variant
  FROM segs
  WHERE len(s) = 4 AND s[1] IN ('train', '60HFRotatep45', '60HFRotaten45') AND s[2] = 'images' AND length > 0
    AND (ends_with(rel, 'jpg') OR ends_with(rel, 'jpeg') OR ends_with(rel, 'png')) AND NOT contains(rel, '._')
), parsed AS (
  SELECT *, string_split(profile, '_') AS fl,
    CASE WHEN contains(file, '.') THEN regexp_extract(file, '^(.*)\\.[^.]*$', 1) ELSE file END AS stem
  FROM cand
), ok AS (
  SELECT *, CAST(fl[4] AS INTEGER) AS age, CASE WHEN fl[2] = 'male' THEN 0 ELSE 1 END AS gender_code
  FROM parsed WHERE len(fl) = 4 AND regexp_matches(fl[4], '^[0-9]+$') AND contains(file, '.')
), coded AS (
  SELECT *, (age >= 26)::INTEGER + (age >= 58)::INTEGER AS age_band,
    CASE WHEN starts_with(stem, 'normal') THEN 2 WHEN starts_with(stem, 'incorrect') THEN 1 ELSE 0 END AS mask_code
  FROM ok
)
SELECT sample_id, profile, variant, stem, age, gender_code, age_band, mask_code,
  mask_code * 6 + gender_code * 3 + age_band AS label
FROM coded
"""

# People are counted exactly, as the job's sketches do for up to 16,384 people.
DATASET_GROWTH_SQL = f"""
WITH f AS (
  SELECT CAST(modificationTime AS DATE) AS day, l.label, l.profile
  FROM ({LABELLED_FILES_SQL}) l JOIN image_files i ON ends_with(i.path, '/' || l.sample_id)
), d AS (SELECT day, label, count(*) AS n_new FROM f GROUP BY ALL)
SELECT d.day, d.label, any_value(d.n_new) AS n_new, count(*) AS n_images, count(DISTINCT f.profile) AS n_people_approx
FROM d JOIN f ON f.label = d.label AND f.day <= d.day
GROUP BY d.day, d.label
"""

INGEST_PROFILES_SQL = """
WITH r AS (SELECT DISTINCT id, gender, race, age, path FROM profiles),
ok AS (SELECT * FROM r WHERE len(string_split(path, '_')) = 4 AND regexp_matches(string_split(path, '_')[4], '^[0-9]+$')),
one AS (SELECT path FROM ok GROUP BY path HAVING count(*) = 1)
SELECT o.path, string_split(o.path, '_')[1] AS id, o.gender, o.age,
  CAST((CASE WHEN o.gender = 'male' THEN 0 WHEN o.gender = 'female' THEN 1 END) * 3 + floor(o.age / 30.0) AS INTEGER) AS stratum,
  coalesce(o.gender = string_split(o.path, '_')[2] AND o.age = CAST(string_split(o.path, '_')[4] AS INTEGER), false) AS consistent
FROM ok o JOIN one USING (path)
"""

LABEL_CONFLICTS_SQL = f"""
WITH p AS ({PARSE_PROFILES_SQL}),
r AS (SELECT DISTINCT * FROM profiles)
SELECT r.path, r.gender AS csv_gender, p.gender AS folder_gender, r.age AS csv_age, p.age AS folder_age,
  coalesce(r.gender <> p.gender, true) AS gender_conflict, coalesce(r.age <> p.age, true) AS age_conflict
FROM r JOIN p ON r.path = p.path
WHERE p.ok AND (coalesce(r.gender <> p.gender, true) OR coalesce(r.age <> p.age, true))
"""

PERSON_SPLIT_SQL = f"""
WITH people AS (SELECT path, stratum FROM ({INGEST_PROFILES_SQL})),
counts AS (SELECT stratum, count(*) AS n_s FROM people GROUP BY stratum),
tot AS (SELECT sum(n_s)::BIGINT AS n, ceil(sum(n_s) * 0.1::DOUBLE)::BIGINT AS v FROM counts),
q0 AS (
  SELECT c.stratum, t.v, (c.n_s * t.v) // t.n AS base, (c.n_s * t.v) % t.n AS rem
  FROM counts c, tot t
),
q1 AS (
  SELECT stratum, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, stratum ASC NULLS LAST)
                                  <= v - sum(base) OVER () THEN 1 ELSE 0 END AS quota
  FROM q0
),
ranked AS (
  SELECT path, stratum, row_number() OVER (PARTITION BY stratum ORDER BY md5('0:split:' || path), path) - 1 AS r
  FROM people
)
SELECT r.path, r.stratum, CASE WHEN r.r < q.quota THEN 'valid' ELSE 'train' END AS split
FROM ranked r JOIN q1 q ON r.stratum IS NOT DISTINCT FROM q.stratum
"""

TRAINING_ROWS_SQL = f"""
WITH lf AS ({LABELLED_FILES_SQL}), ps AS ({PERSON_SPLIT_SQL})
SELECT lf.*, ps.split FROM lf JOIN ps ON lf.profile = ps.path
WHERE ps.split = 'train' OR lf.variant = 'orig'
"""

TRAINING_MANIFEST_SQL = f"""
SELECT sample_id, profile, variant, split, label FROM ({TRAINING_ROWS_SQL})
"""

SPLIT_CLASS_COUNTS_SQL = f"""
WITH m AS ({TRAINING_MANIFEST_SQL})
SELECT split, label,
  count(DISTINCT CASE WHEN variant = 'orig' THEN profile END)::BIGINT AS n_people,
  count(CASE WHEN variant = 'orig' THEN 1 END)::BIGINT AS n_images,
  count(*)::BIGINT AS n_images_oversampled
FROM m GROUP BY split, label
"""

CLASS_DISTRIBUTION_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}),
k AS (
  SELECT split, profile, 'age' AS grouping, age AS value FROM t WHERE variant = 'orig'
  UNION ALL SELECT split, profile, 'age_band', age_band FROM t WHERE variant = 'orig'
  UNION ALL SELECT split, profile, 'gender', gender_code FROM t WHERE variant = 'orig'
  UNION ALL SELECT split, profile, 'gender_band', gender_code * 3 + age_band FROM t WHERE variant = 'orig'
  UNION ALL SELECT split, profile, 'label', label FROM t
)
SELECT split, grouping, CAST(value AS INTEGER) AS value, count(DISTINCT profile)::BIGINT AS n_people,
  count(*)::BIGINT AS n_images
FROM k GROUP BY split, grouping, value
"""

APPROX_PEOPLE_PER_CLASS_SQL = f"""
WITH m AS ({TRAINING_MANIFEST_SQL})
SELECT split, label, count(DISTINCT profile)::BIGINT AS n_people_approx, count(*)::BIGINT AS n_images
FROM m GROUP BY split, label
"""

HOLDOUT_SPLIT_SQL = f"""
WITH s AS (SELECT sample_id FROM ({LABELLED_FILES_SQL})),
k AS (SELECT CAST(floor(count(*) * 0.1::DOUBLE) AS BIGINT) AS k FROM s),
r AS (SELECT sample_id, row_number() OVER (ORDER BY md5('0:holdout:' || sample_id), sample_id) - 1 AS r FROM s)
SELECT r.sample_id, CASE WHEN r.r < k.k THEN 'valid' ELSE 'train' END AS split FROM r, k
"""

ASSIGN_BATCHES_SQL = f"""
WITH t AS (SELECT sample_id FROM ({TRAINING_MANIFEST_SQL}) WHERE split = 'train'),
e AS (SELECT t.sample_id, CAST(ep AS INTEGER) AS epoch FROM t CROSS JOIN range(1, 4) r(ep)),
r AS (
  SELECT epoch, sample_id,
    row_number() OVER (PARTITION BY epoch ORDER BY md5('0:batch:' || epoch || ':' || sample_id), sample_id) - 1 AS r
  FROM e
)
SELECT epoch, sample_id, CAST(r // 256 AS BIGINT) AS batch_id, CAST(r % 256 AS INTEGER) AS pos FROM r
"""

OVERSAMPLE_PLAN_SQL = f"""
WITH people AS (SELECT path FROM ({SELECT_MINORITY_SQL})),
e AS (
  SELECT p.path, s.stem FROM people p
  CROSS JOIN (VALUES ('incorrect_mask'), ('mask1'), ('mask2'), ('mask3'), ('mask4'), ('mask5'), ('normal')) s(stem)
),
{_LISTING.strip().removeprefix('WITH ')},
files AS (
  SELECT s[3] AS folder, s[4] AS file_name, path AS file_path FROM segs
  WHERE len(s) = 4 AND s[1] = 'train' AND s[2] = 'images' AND length > 0
),
src AS (
  SELECT e.path AS profile, e.stem, min(f.file_path) AS source_path
  FROM e LEFT JOIN files f ON f.folder = e.path AND starts_with(f.file_name, e.stem)
  GROUP BY e.path, e.stem
),
v AS (SELECT * FROM (VALUES ('HRp45', '60HFRotatep45'), ('HRn45', '60HFRotaten45')) t(variant, tree)),
planned AS (
  SELECT src.profile, src.stem, v.variant, src.source_path,
    CASE WHEN src.source_path IS NOT NULL THEN
      'file:/mnt/face_mask/input/' || v.tree || '/images/' || src.profile || '/' || src.stem || v.variant || '.' ||
      regexp_extract(src.source_path, '\\.([^./]*)$', 1) END AS out_path,
    CASE WHEN src.source_path IS NULL THEN NULL
         WHEN v.variant = 'HRp45' THEN 15.0 + 30.0 * (('0x' || substr(md5('0:rotate:' || src.source_path), 1, 8))::BIGINT / 4294967296.0)
         ELSE -45.0 END AS angle
  FROM src CROSS JOIN v
)
SELECT p.*, (i.path IS NOT NULL) AS exists FROM planned p LEFT JOIN image_files i ON i.path = p.out_path
"""

LABELLED_QUARANTINE_SQL = f"""
{_LISTING},
cand AS (
  SELECT path, rel AS sample_id, string_split(s[3], '_') AS fl, s[4] AS file FROM segs
  WHERE len(s) = 4 AND s[1] IN ('train', '60HFRotatep45', '60HFRotaten45') AND s[2] = 'images' AND length > 0
    AND (ends_with(rel, 'jpg') OR ends_with(rel, 'jpeg') OR ends_with(rel, 'png')) AND NOT contains(rel, '._')
)
SELECT path, sample_id, CASE WHEN folder_ok THEN 'file name without extension' ELSE 'unparseable person folder' END AS reason
FROM (SELECT *, coalesce(len(fl) = 4 AND regexp_matches(fl[4], '^[0-9]+$'), false) AS folder_ok FROM cand)
WHERE NOT folder_ok OR NOT contains(file, '.')
"""

PROFILE_QUARANTINE_SQL = """
WITH r AS (SELECT DISTINCT id, gender, race, age, path FROM profiles),
p AS (SELECT *, coalesce(len(string_split(path, '_')) = 4 AND regexp_matches(string_split(path, '_')[4], '^[0-9]+$'), false) AS ok FROM r),
many AS (SELECT path FROM p WHERE ok GROUP BY path HAVING count(*) > 1)
SELECT id, gender, race, age, path, 'unparseable path' AS reason FROM p WHERE NOT ok
UNION ALL
SELECT id, gender, race, age, path, 'conflicting rows for one path' FROM p WHERE ok AND path IN (SELECT path FROM many)
"""
