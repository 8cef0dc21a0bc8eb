"""Reference SQL (DuckDB dialect) for the run-log jobs, over the dataset tables
registered as views under their names. Tests run each statement and compare its
rows with the Spark job of the same name."""

# Labelled, NaN-free, de-duplicated scores with logits in double, argmax and
# log-sum-exp per row.
_SCORED = """
WITH clean AS (
  SELECT DISTINCT * FROM scores WHERE label IS NOT NULL AND len(list_filter(logits, lambda x: isnan(x))) = 0
), f AS (
  SELECT *, CAST(logits AS DOUBLE[]) AS z FROM clean
), g AS (
  SELECT *, list_position(z, list_max(z)) - 1 AS pred,
    list_max(z) + ln(list_sum(list_transform(z, lambda x: exp(x - list_max(z))))) AS lse
  FROM f
)
"""

ACCURACY_SQL = _SCORED + """
SELECT run_id, epoch, phase, count(*)::BIGINT AS n, avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
FROM g GROUP BY run_id, epoch, phase
"""

CONFUSION_MATRIX_SQL = _SCORED + """
SELECT run_id, epoch, phase, label, CAST(pred AS INTEGER) AS pred, count(*)::BIGINT AS n
FROM g GROUP BY run_id, epoch, phase, label, pred
"""

_PER_CLASS = """
, cm AS (SELECT {by}, label, pred, count(*) AS n FROM g GROUP BY {by}, label, pred),
cls AS (
  SELECT {by}, label AS class, n AS sup, CASE WHEN label = pred THEN n ELSE 0 END AS tp, 0 AS prd FROM cm
  UNION ALL SELECT {by}, pred, 0, 0, n FROM cm
),
pc AS (
  SELECT {by}, class, sum(sup) AS support, sum(tp) AS tp, sum(prd) AS predicted FROM cls GROUP BY {by}, class
),
pcf AS (
  SELECT {by}, CAST(class AS INTEGER) AS class, support::BIGINT AS support, tp::BIGINT AS tp,
    (predicted - tp)::BIGINT AS fp, (support - tp)::BIGINT AS fn,
    CASE WHEN predicted > 0 THEN tp / predicted END AS precision,
    CASE WHEN support > 0 THEN tp / support END AS recall,
    2 * tp / (2 * tp + (predicted - tp) + (support - tp)) AS f1
  FROM pc
)
"""

_BY = "run_id, epoch, phase"

PER_CLASS_F1_SQL = _SCORED + _PER_CLASS.format(by=_BY) + "SELECT * FROM pcf"

MACRO_F1_SQL = _SCORED + _PER_CLASS.format(by=_BY) + """
SELECT run_id, epoch, phase, sum(support)::BIGINT AS n, count(*)::INTEGER AS n_classes, avg(f1) AS macro_f1
FROM pcf GROUP BY run_id, epoch, phase
"""

TOP_K_ACCURACY_SQL = _SCORED + """
, r AS (
  SELECT run_id, epoch, phase,
    len(list_filter(z, lambda x, i: x > z[label + 1] OR (x = z[label + 1] AND i - 1 < label))) AS rk
  FROM g
), k AS (SELECT * FROM (VALUES (1), (3), (5)) t(k))
SELECT run_id, epoch, phase, count(*)::BIGINT AS n, CAST(k.k AS INTEGER) AS k,
  avg(CASE WHEN rk < k.k THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
  100.0 * (1.0 - avg(CASE WHEN rk < k.k THEN 1.0 ELSE 0.0 END)::DOUBLE) AS error_pct
FROM r CROSS JOIN k GROUP BY run_id, epoch, phase, k.k
"""

CROSS_ENTROPY_SQL = _SCORED + """
SELECT run_id, epoch, phase, count(*)::BIGINT AS n, avg(lse - z[label + 1]) AS cross_entropy
FROM g GROUP BY run_id, epoch, phase
"""

SOFT_CROSS_ENTROPY_SQL = _SCORED + """
, t AS (
  SELECT *, (lam IS NOT NULL AND label_b IS NOT NULL) AS mixed FROM g
), r AS (
  SELECT run_id, epoch, phase,
    CASE WHEN mixed THEN -(lam * (z[label + 1] - lse) + (1 - lam) * (z[label_b + 1] - lse))
         ELSE -(z[label + 1] - lse) END AS row_loss
  FROM t
)
SELECT run_id, epoch, phase, count(*)::BIGINT AS n, avg(row_loss) AS soft_cross_entropy
FROM r GROUP BY run_id, epoch, phase
"""

_SOFT_F1 = """
, p AS (SELECT {by}, label, list_transform(z, lambda x: exp(x - lse)) AS p FROM g),
e AS (SELECT {by}, label, c, p[c + 1] AS pc FROM p CROSS JOIN range(0, 18) t(c)),
s AS (
  SELECT {by}, c, sum(pc) AS s, sum(CASE WHEN label = c THEN pc ELSE 0.0 END) AS tp,
    sum(CASE WHEN label = c THEN 1.0 ELSE 0.0 END) AS nc
  FROM e GROUP BY {by}, c
),
pr AS (SELECT *, tp / (s + 1e-7) AS pp, tp / (nc + 1e-7) AS rr FROM s),
sf AS (
  SELECT {by}, 1.0 - avg(greatest(least(2 * pp * rr / (pp + rr + 1e-7), 1 - 1e-7), 1e-7)) AS soft_f1
  FROM pr GROUP BY {by}
)
"""

SOFT_F1_LOSS_SQL = _SCORED + _SOFT_F1.format(by=_BY) + """
, cnt AS (SELECT run_id, epoch, phase, count(*)::BIGINT AS n FROM g GROUP BY run_id, epoch, phase)
SELECT cnt.run_id, cnt.epoch, cnt.phase, cnt.n, sf.soft_f1 AS soft_f1_loss
FROM cnt JOIN sf USING (run_id, epoch, phase)
"""

MSE_LOSS_SQL = _SCORED + """
SELECT run_id, epoch, phase, count(*)::BIGINT AS n,
  avg((list_sum(list_transform(z, lambda x: x * x)) + 1.0 - 2.0 * z[label + 1]) / 18.0) AS mse
FROM g GROUP BY run_id, epoch, phase
"""

RUN_CONFIG_TABLE_SQL = """
WITH c AS (SELECT run_id, CASE WHEN json_valid(config) THEN config END AS j FROM run_configs),
m AS (
  SELECT *, json_extract_string(j, '$.trainer.monitor') AS mon FROM c
)
SELECT run_id,
  json_extract_string(j, '$.name') AS name,
  json_extract_string(j, '$.arch.type') AS arch,
  TRY_CAST(json_extract_string(j, '$.data_loader.args.batch_size') AS INTEGER) AS batch_size,
  TRY_CAST(json_extract_string(j, '$.data_loader.args.validation_split') AS DOUBLE) AS validation_split,
  TRY_CAST(json_extract_string(j, '$.cutmix.type') AS BOOLEAN) AS cutmix,
  TRY_CAST(json_extract_string(j, '$.cutmix.prob') AS DOUBLE) AS cutmix_prob,
  TRY_CAST(json_extract_string(j, '$.cutmix.beta') AS DOUBLE) AS cutmix_beta,
  json_extract_string(j, '$.loss') AS loss,
  TRY_CAST(json_extract_string(j, '$.optimizer.args.lr') AS DOUBLE) AS lr,
  TRY_CAST(json_extract_string(j, '$.trainer.epochs') AS INTEGER) AS epochs,
  TRY_CAST(json_extract_string(j, '$.trainer.save_period') AS INTEGER) AS save_period,
  TRY_CAST(json_extract_string(j, '$.trainer.early_stop') AS INTEGER) AS early_stop,
  nullif(regexp_extract(coalesce(mon, ''), '^\\s*(\\S+)\\s+(\\S+)\\s*$', 1), '') AS monitor_mode,
  nullif(regexp_extract(coalesce(mon, ''), '^\\s*(\\S+)\\s+(\\S+)\\s*$', 2), '') AS monitor_key
FROM m
"""

EVALUATE_RUN_SQL = _SCORED + _PER_CLASS.format(by=_BY) + _SOFT_F1.format(by=_BY) + f"""
, mac AS (SELECT run_id, epoch, phase, avg(f1) AS macro_f1 FROM pcf GROUP BY run_id, epoch, phase),
base AS (
  SELECT run_id, epoch, phase, count(*)::BIGINT AS n,
    avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
    avg(lse - z[label + 1]) AS ce,
    avg((list_sum(list_transform(z, lambda x: x * x)) + 1.0 - 2.0 * z[label + 1]) / 18.0) AS mse
  FROM g GROUP BY run_id, epoch, phase
),
cfg AS ({RUN_CONFIG_TABLE_SQL})
SELECT b.run_id, b.epoch, b.phase, b.n,
  CASE cfg.loss WHEN 'F1_loss' THEN sf.soft_f1 WHEN 'CE_loss' THEN b.ce WHEN 'MSE' THEN b.mse END AS loss,
  b.accuracy, mac.macro_f1
FROM base b JOIN mac USING (run_id, epoch, phase) JOIN sf USING (run_id, epoch, phase)
LEFT JOIN cfg ON cfg.run_id = b.run_id
"""

PER_BATCH_EPOCH_METRICS_SQL = _SCORED + _PER_CLASS.format(by="run_id, epoch, phase, batch_id") + """
, b AS (
  SELECT run_id, epoch, phase, batch_id, sum(tp) / sum(support) AS acc, avg(f1) AS f1
  FROM pcf GROUP BY run_id, epoch, phase, batch_id
)
SELECT run_id, epoch, phase, count(*)::BIGINT AS n_batches, avg(acc) AS mean_accuracy, avg(f1) AS mean_macro_f1
FROM b GROUP BY run_id, epoch, phase
"""

RUN_LEADERBOARD_SQL = f"""
WITH ev AS ({EVALUATE_RUN_SQL}),
cfg AS ({RUN_CONFIG_TABLE_SQL}),
v AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY round(macro_f1, 12) DESC, epoch) AS rn FROM ev WHERE phase = 'valid'
),
b AS (SELECT run_id, epoch AS best_epoch, macro_f1 AS val_macro_f1, accuracy AS val_accuracy, loss AS val_loss FROM v WHERE rn = 1)
SELECT b.run_id, cfg.name, CAST(b.best_epoch AS INTEGER) AS best_epoch, b.val_macro_f1, b.val_accuracy, b.val_loss,
  CAST(row_number() OVER (ORDER BY round(b.val_macro_f1, 12) DESC, b.run_id) AS INTEGER) AS rank
FROM b LEFT JOIN cfg USING (run_id)
"""

_CUTMIX_ROWS = f"""
WITH cfg AS ({RUN_CONFIG_TABLE_SQL}),
clean AS (
  SELECT DISTINCT s.* FROM scores s JOIN cfg ON s.run_id = cfg.run_id
  WHERE cfg.cutmix AND s.phase = 'train' AND len(list_filter(s.logits, lambda x: isnan(x))) = 0
), f AS (
  SELECT *, CAST(logits AS DOUBLE[]) AS z FROM clean
), g AS (
  SELECT *, list_position(z, list_max(z)) - 1 AS pred,
    list_max(z) + ln(list_sum(list_transform(z, lambda x: exp(x - list_max(z))))) AS lse
  FROM f
)
"""

MIXED_ACCURACY_SQL = _CUTMIX_ROWS + """
SELECT run_id, epoch, count(*)::BIGINT AS n,
  avg(CASE WHEN lam IS NOT NULL THEN lam * (CASE WHEN pred = label THEN 1.0 ELSE 0.0 END)
                                  + (1 - lam) * (CASE WHEN pred = label_b THEN 1.0 ELSE 0.0 END)
           ELSE (CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) END) AS mixed_accuracy
FROM g GROUP BY run_id, epoch
"""

MIXED_LOSS_SQL = _CUTMIX_ROWS + """
, y AS (
  SELECT run_id, epoch, batch_id, 'own' AS side, label AS y, z, lse FROM g WHERE label IS NOT NULL
  UNION ALL SELECT run_id, epoch, batch_id, 'partner', label_b, z, lse FROM g WHERE label_b IS NOT NULL
),
e AS (SELECT run_id, epoch, batch_id, side, y, c, exp(z[c + 1] - lse) AS pc FROM y CROSS JOIN range(0, 18) t(c)),
s AS (
  SELECT run_id, epoch, batch_id, side, c, sum(pc) AS s,
    sum(CASE WHEN y = c THEN pc ELSE 0.0 END) AS tp, sum(CASE WHEN y = c THEN 1.0 ELSE 0.0 END) AS n
  FROM e GROUP BY ALL
),
pr AS (SELECT *, tp / (s + 1e-7) AS p, tp / (n + 1e-7) AS r FROM s),
sf AS (
  SELECT run_id, epoch, batch_id, side, 1.0 - avg(greatest(least(2 * p * r / (p + r + 1e-7), 1 - 1e-7), 1e-7)) AS f1
  FROM pr GROUP BY ALL
),
o AS (
  SELECT run_id, epoch, batch_id, side, avg(lse - z[y + 1]) AS ce,
    avg((list_sum(list_transform(z, lambda x: x * x)) + 1.0 - 2.0 * z[y + 1]) / 18.0) AS mse
  FROM y GROUP BY ALL
),
l AS (
  SELECT run_id, epoch, batch_id, side, CASE loss WHEN 'F1_loss' THEN f1 WHEN 'CE_loss' THEN ce WHEN 'MSE' THEN mse END AS l
  FROM sf JOIN o USING (run_id, epoch, batch_id, side) JOIN cfg USING (run_id)
),
b AS (SELECT run_id, epoch, batch_id, count(*)::BIGINT AS n, max(lam) AS lam FROM g GROUP BY ALL)
SELECT b.*, CASE WHEN lam IS NOT NULL THEN lam * a.l + (1 - lam) * p.l ELSE a.l END AS mixed_loss
FROM b LEFT JOIN (FROM l WHERE side = 'own') a USING (run_id, epoch, batch_id)
LEFT JOIN (FROM l WHERE side = 'partner') p USING (run_id, epoch, batch_id)
"""

PREDICT_CLASS_SQL = """
SELECT run_id, epoch, phase, sample_id,
  CASE WHEN len(list_filter(logits, lambda x: isnan(x))) = 0 THEN CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) END AS pred
FROM scores
"""

TOP_K_CLASSES_SQL = """
SELECT run_id, epoch, phase, sample_id,
  CASE WHEN len(list_filter(logits, lambda x: isnan(x))) = 0 THEN
    list_transform(list_slice(list_sort(list_transform(CAST(logits AS DOUBLE[]), lambda x, i: {'nz': -x, 'idx': i - 1})), 1, 3),
                   lambda s: CAST(s.idx AS INTEGER)) END AS top_k
FROM scores
"""

ONE_HOT_LABELS_SQL = """
SELECT run_id, epoch, phase, sample_id,
  CASE WHEN label IS NOT NULL THEN list_transform(range(0, 18), lambda j: CASE WHEN j = label THEN 1.0 ELSE 0.0 END::DOUBLE) END AS target
FROM scores
"""

SOFTMAX_PROBS_SQL = """
WITH z AS (SELECT *, CAST(logits AS DOUBLE[]) AS z FROM scores),
l AS (SELECT *, list_max(z) + ln(list_sum(list_transform(z, lambda x: exp(x - list_max(z))))) AS lse FROM z)
SELECT run_id, epoch, phase, sample_id,
  CASE WHEN len(list_filter(z, lambda x: isnan(x))) = 0 THEN list_transform(z, lambda x: exp(x - lse)) END AS probs
FROM l
"""

PREDICTION_LOG_SQL = """
SELECT run_id, epoch, sample_id,
  CASE WHEN len(list_filter(logits, lambda x: isnan(x))) = 0 THEN CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) END AS ans,
  label
FROM (SELECT DISTINCT * FROM scores WHERE phase = 'train')
"""

SPLIT_LEAKAGE_CHECK_SQL = """
WITH s AS (
  SELECT run_id, phase, sample_id, string_split(sample_id, '/') AS parts FROM scores WHERE phase IN ('train', 'valid')
), pp AS (
  SELECT DISTINCT run_id, phase, CASE WHEN len(parts) >= 2 THEN parts[len(parts) - 1] END AS person FROM s
), per AS (
  SELECT run_id, person, max(CASE WHEN phase = 'train' THEN 1 ELSE 0 END) AS t, max(CASE WHEN phase = 'valid' THEN 1 ELSE 0 END) AS v
  FROM pp GROUP BY run_id, person
), ppl AS (
  SELECT run_id, sum(t)::BIGINT AS n_train_people, sum(v)::BIGINT AS n_valid_people, sum(t * v)::BIGINT AS n_shared
  FROM per GROUP BY run_id
), cp AS (
  SELECT run_id, count(DISTINCT sample_id)::BIGINT AS n_valid_copies FROM s
  WHERE phase = 'valid' AND NOT starts_with(sample_id, 'train/images/') GROUP BY run_id
)
SELECT ppl.*, coalesce(cp.n_valid_copies, 0)::BIGINT AS n_valid_copies FROM ppl LEFT JOIN cp USING (run_id)
"""

COMPACT_SCORE_LOG_SQL = """
SELECT run_id, epoch, phase, sample_id, batch_id, label, logits, label_b, lam, logged_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY run_id, epoch, phase, sample_id
    ORDER BY logged_at DESC, logits ASC, batch_id ASC NULLS FIRST, label ASC NULLS FIRST,
             label_b ASC NULLS FIRST, lam ASC NULLS FIRST) AS rn
  FROM scores
) WHERE rn = 1
"""

# ---------------------------------------------------------------- batch metrics

_METRICS = """
WITH m AS (SELECT DISTINCT * FROM batch_metrics WHERE value IS NOT NULL)
"""

METRIC_SUMMARY_SQL = _METRICS + """
SELECT run_id, epoch, phase, metric, sum(value * n) AS total, sum(n)::BIGINT AS counts,
  CASE WHEN sum(n) = 0 THEN 0.0 ELSE sum(value * n) / sum(n) END AS average
FROM m GROUP BY run_id, epoch, phase, metric
"""

RUNNING_METRICS_SQL = _METRICS + """
, b AS (SELECT run_id, epoch, phase, metric, batch_id, sum(value * n) AS t, sum(n) AS c FROM m GROUP BY ALL)
SELECT run_id, epoch, phase, metric, batch_id,
  sum(c) OVER w::BIGINT AS running_count, CASE WHEN sum(c) OVER w = 0 THEN 0.0 ELSE sum(t) OVER w / sum(c) OVER w END AS running_average
FROM b
WINDOW w AS (PARTITION BY run_id, epoch, phase, metric ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

EPOCH_HISTORY_SQL = f"""
WITH s AS ({METRIC_SUMMARY_SQL})
SELECT run_id, epoch,
  max(CASE WHEN phase = 'train' AND metric = 'loss' THEN average END) AS Train_loss,
  max(CASE WHEN phase = 'train' AND metric = 'accuracy' THEN average END) AS Train_accuracy,
  max(CASE WHEN phase = 'train' AND metric = 'f1_score' THEN average END) AS Train_f1_score,
  max(CASE WHEN phase = 'valid' AND metric = 'loss' THEN average END) AS Val_loss,
  max(CASE WHEN phase = 'valid' AND metric = 'accuracy' THEN average END) AS Val_accuracy,
  max(CASE WHEN phase = 'valid' AND metric = 'f1_score' THEN average END) AS Val_f1_score
FROM s GROUP BY run_id, epoch
"""

BEST_SO_FAR_SQL = f"""
WITH h AS ({EPOCH_HISTORY_SQL}),
v AS (SELECT run_id, epoch, CASE WHEN isnan(Val_loss) THEN NULL ELSE Val_loss END AS value FROM h),
w AS (
  SELECT *,
    min(value) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
    min(value) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM v
)
SELECT run_id, epoch, value, best, coalesce(value IS NOT NULL AND (prev IS NULL OR value <= prev), false) AS improved FROM w
"""

EARLY_STOP_SQL = f"""
WITH b AS ({BEST_SO_FAR_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS rn FROM b),
s AS (
  SELECT run_id, epoch, CAST(rn - coalesce(max(CASE WHEN improved THEN rn END) OVER (
    PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS INTEGER) AS since
  FROM r
),
f AS (SELECT *, since > 10 AS stop FROM s),
c AS (SELECT *, min(CASE WHEN stop THEN epoch END) OVER (PARTITION BY run_id) AS first_stop FROM f)
SELECT run_id, epoch, since, stop FROM c WHERE first_stop IS NULL OR epoch <= first_stop
"""

RUN_MONITOR_SQL = f"""
WITH h AS ({EPOCH_HISTORY_SQL}),
cfg AS ({RUN_CONFIG_TABLE_SQL}),
j AS (
  SELECT h.*, lower(cfg.monitor_key) AS k, cfg.monitor_mode AS mode, cfg.early_stop, cfg.save_period
  FROM h LEFT JOIN cfg USING (run_id)
),
v AS (
  SELECT run_id, epoch, early_stop, save_period, mode,
    CASE k WHEN 'train_loss' THEN 'Train_loss' WHEN 'train_accuracy' THEN 'Train_accuracy'
           WHEN 'train_f1_score' THEN 'Train_f1_score' WHEN 'val_loss' THEN 'Val_loss'
           WHEN 'val_accuracy' THEN 'Val_accuracy' WHEN 'val_f1_score' THEN 'Val_f1_score' END AS key_name,
    CASE k WHEN 'train_loss' THEN Train_loss WHEN 'train_accuracy' THEN Train_accuracy
           WHEN 'train_f1_score' THEN Train_f1_score WHEN 'val_loss' THEN Val_loss
           WHEN 'val_accuracy' THEN Val_accuracy WHEN 'val_f1_score' THEN Val_f1_score END AS raw
  FROM j
),
o AS (
  SELECT *, coalesce(key_name IS NOT NULL AND mode IN ('min', 'max'), false) AS on_,
    CASE WHEN isnan(raw) THEN NULL ELSE raw END AS val
  FROM v
),
w AS (
  SELECT *,
    CASE WHEN mode = 'max' THEN max(val) OVER bef ELSE min(val) OVER bef END AS prev,
    row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS rn
  FROM o
  WINDOW bef AS (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
i AS (
  SELECT *, coalesce(on_ AND val IS NOT NULL AND (prev IS NULL OR (CASE WHEN mode = 'max' THEN val >= prev ELSE val <= prev END)),
                     false) AS improved
  FROM w
),
s AS (
  SELECT *, rn - coalesce(max(CASE WHEN improved THEN rn END) OVER (
    PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS since
  FROM i
),
st AS (
  SELECT *, min(CASE WHEN on_ AND coalesce(early_stop > 0, false) AND since > early_stop THEN epoch END)
    OVER (PARTITION BY run_id) AS stop_epoch
  FROM s
),
k AS (
  SELECT *, coalesce(save_period > 0 AND epoch % save_period = 0 AND (stop_epoch IS NULL OR epoch < stop_epoch), false) AS saved
  FROM st WHERE stop_epoch IS NULL OR epoch <= stop_epoch
),
r AS (
  SELECT run_id, bool_or(on_) AS on_, max(key_name) AS key_name, max(epoch) AS last_epoch, min(stop_epoch) AS stop_epoch,
    max(epoch) FILTER (WHERE improved) AS best_epoch,
    arg_max(val, epoch) FILTER (WHERE improved) AS best_value,
    max(epoch) FILTER (WHERE improved AND saved) AS best_saved_epoch,
    list(CAST(epoch AS INTEGER) ORDER BY epoch) FILTER (WHERE saved) AS saved_epochs
  FROM k GROUP BY run_id
),
runs AS (SELECT DISTINCT run_id FROM batch_metrics)
SELECT runs.run_id,
  CASE WHEN r.on_ THEN r.key_name END AS monitor_key,
  CAST(r.last_epoch AS INTEGER) AS last_epoch,
  CAST(CASE WHEN r.on_ THEN r.stop_epoch END AS INTEGER) AS stop_epoch,
  CAST(CASE WHEN r.on_ THEN r.best_epoch END AS INTEGER) AS best_epoch,
  CASE WHEN r.on_ THEN r.best_value END AS best_value,
  CAST(CASE WHEN r.on_ THEN r.best_saved_epoch END AS INTEGER) AS best_saved_epoch,
  coalesce(r.saved_epochs, []) AS saved_epochs
FROM runs LEFT JOIN r USING (run_id)
"""

STREAM_SCORE_METRICS_SQL = f"""
WITH a AS ({ACCURACY_SQL}), c AS ({CROSS_ENTROPY_SQL})
SELECT a.run_id, a.epoch, a.phase, a.n, a.accuracy, c.cross_entropy FROM a JOIN c USING (run_id, epoch, phase)
"""

# Labelled rows with whole logits, repeats counted once, and log-sum-exp.
_JUDGED = """
WITH clean AS (
  SELECT DISTINCT *, CAST(logits AS DOUBLE[]) AS z FROM scores
  WHERE label BETWEEN 0 AND 17 AND len(list_filter(logits, lambda x: x IS NULL OR isnan(x))) = 0
)
"""

COMPETITION_SCORE_SQL = _JUDGED + """
, r AS (
  SELECT run_id, epoch, label, list_position(z, list_max(z)) - 1 AS pred, string_split(string_split(sample_id, '/')[-2], '_') AS f
  FROM clean WHERE phase = 'valid'
), t AS (
  SELECT *, label - label % 3 + CASE WHEN CAST(f[4] AS DOUBLE) < 30 THEN 0 WHEN CAST(f[4] AS DOUBLE) < 60 THEN 1 ELSE 2 END AS target
  FROM r WHERE len(f) = 4 AND regexp_full_match(f[4], '[0-9]+')
), sides AS (
  SELECT run_id, epoch, 'target' AS judge, target AS c, 1 AS sup, 0 AS prd, CAST(pred = target AS INT) AS tp FROM t
  UNION ALL SELECT run_id, epoch, 'target', pred, 0, 1, 0 FROM t
  UNION ALL SELECT run_id, epoch, 'label', label, 1, 0, CAST(pred = label AS INT) FROM t
  UNION ALL SELECT run_id, epoch, 'label', pred, 0, 1, 0 FROM t
), f1 AS (
  SELECT run_id, epoch, judge, c, 2 * sum(tp) / (sum(sup) + sum(prd)) AS f1 FROM sides GROUP BY ALL
), m AS (
  SELECT run_id, epoch, avg(f1) FILTER (judge = 'target') AS macro_f1, avg(f1) FILTER (judge = 'label') AS label_f1
  FROM f1 GROUP BY run_id, epoch
), n AS (
  SELECT run_id, epoch, count(*) AS n, count(*) FILTER (target <> label) AS n_moved, avg(CAST(pred = target AS INT)) AS accuracy
  FROM t GROUP BY run_id, epoch
)
SELECT * FROM n JOIN m USING (run_id, epoch)
"""

MASK_DETECTION_AUC_SQL = _JUDGED + """
, p AS (SELECT *, list_max(z) + ln(list_sum(list_transform(z, lambda x: exp(x - list_max(z))))) AS lse FROM clean),
s AS (
  SELECT run_id, epoch, phase, CAST(state AS INTEGER) AS state, label // 6 = state AS inside,
    list_sum(list_transform(z[6 * state + 1 : 6 * state + 6], lambda x: exp(x - lse))) AS score
  FROM p CROSS JOIN range(0, 3) t(state)
), r AS (
  SELECT *, rank() OVER w + (count(*) OVER (PARTITION BY run_id, epoch, phase, state, score) - 1) / 2 AS place
  FROM s WINDOW w AS (PARTITION BY run_id, epoch, phase, state ORDER BY score)
), g AS (
  SELECT run_id, epoch, phase, state, count(*) FILTER (inside) AS n_in, count(*) FILTER (NOT inside) AS n_out,
    sum(place) FILTER (inside) AS places
  FROM r GROUP BY run_id, epoch, phase, state
)
SELECT run_id, epoch, phase, state, n_in, n_out,
  CASE WHEN n_in > 0 AND n_out > 0 THEN (places - n_in * (n_in + 1) / 2) / (n_in * n_out) END AS auc
FROM g
"""
