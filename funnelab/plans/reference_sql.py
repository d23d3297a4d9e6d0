"""Reference SQL (DuckDB dialect) stating what the analysis jobs return.

Each constant is a self-contained query over views named after the tables
(``funnel_events``, ``funnel_metrics``, ...).  The SQL spells out the
definitions row by row -- per-user linearized values, direct sample
variances, a series for the Student-t tail -- independently of the cell-sum
plan the Spark jobs use, so the two can be compared.
"""

from __future__ import annotations

STEP_NAMES = ("homepage_viewed", "product_viewed", "product_added_to_cart", "order_placed", "review_written")
ADJACENT = (
    ("hv2pv", "homepage_viewed", "product_viewed"),
    ("pv2pa", "product_viewed", "product_added_to_cart"),
    ("pa2op", "product_added_to_cart", "order_placed"),
    ("op2rw", "order_placed", "review_written"),
)


def _step_count(step: str) -> str:
    return (
        f"CASE WHEN bool_or(event_name = '{step}') THEN "
        f"CAST(count(DISTINCT CASE WHEN event_name = '{step}' THEN event_uuid END) AS BIGINT) END AS {step}"
    )


FUNNEL_CTE = (
    "funnel AS (SELECT {lead}experiment_uuid, experiment_group, user_uuid, "
    + ", ".join(_step_count(s) for s in STEP_NAMES)
    + " FROM {events} GROUP BY ALL)"
)

METRICS_VALUES = ", ".join(f"('{m}', '{x}', '{y}')" for m, x, y in ADJACENT)


def _pairs_cte(metrics_source: str, by: str = "") -> str:
    cases_x = " ".join(f"WHEN '{s}' THEN f.{s}" for s in STEP_NAMES)
    lead = f"f.{by}, " if by else ""
    return (
        f"pairs AS (SELECT {lead}f.experiment_uuid, f.experiment_group, f.user_uuid, m.metric_name, "
        f"CASE m.denominator_step {cases_x} END AS x, "
        f"CASE m.numerator_step {cases_x} END AS y "
        f"FROM funnel f CROSS JOIN ({metrics_source}) m)"
    )


ADJACENT_SOURCE = f"SELECT * FROM (VALUES {METRICS_VALUES}) t(metric_name, denominator_step, numerator_step)"

# Two-sided Student-t tail P(|T| >= |t|) as a series in z = t^2 / (dof + t^2):
# 1 - sum_j exp((j + 1/2) ln z + (dof/2) ln(1 - z) + lgamma(dof/2 + 1/2 + j) - lgamma(dof/2) - lgamma(3/2 + j)).
P_VALUE_EXPR = (
    "CASE WHEN t IS NULL OR dof IS NULL THEN NULL WHEN t = 0 THEN 1.0 ELSE greatest(0.0, 1.0 - list_sum(list_transform(range(6000), "
    "lambda j: exp((j + 0.5) * ln(t * t / (dof + t * t)) + (dof / 2.0) * ln(dof / (dof + t * t)) "
    "+ lgamma(dof / 2.0 + 0.5 + j) - lgamma(dof / 2.0) - lgamma(1.5 + j))))) END"
)


def _value_expr(missing: str) -> str:
    if missing == "compat":
        return "CASE WHEN x IS NULL THEN NULL WHEN y IS NULL THEN 0.0 ELSE y - kappa * x END"
    return "CASE WHEN x IS NULL AND y IS NULL THEN NULL ELSE coalesce(y, 0) - kappa * coalesce(x, 0) END"


def report_sql(
    *,
    kappa_scope: str = "pooled",
    missing: str = "compat",
    control: str = "A",
    treatment: str = "B",
    metrics_source: str = ADJACENT_SOURCE,
    events: str = "funnel_events",
    output: str = "report",
    by: str = "",
) -> str:
    """The experiment report, or one of its intermediate tables, as DuckDB SQL.

    ``output``: ``report`` (published columns), ``welch`` (t-test columns),
    ``p_values`` (t, dof and p), ``moments`` (per arm), ``values`` (per user).
    """
    lead = f"{by}, " if by else ""
    by_join = f" AND k.{by} = p.{by}" if by else ""
    ab_join = f" AND a.{by} = b.{by}" if by else ""
    a_lead = f"a.{by}, " if by else ""
    if kappa_scope == "pooled":
        kappa_cte = (
            f"kappa AS (SELECT {lead}metric_name, CASE WHEN sum(x) = 0 THEN NULL ELSE sum(y)::DOUBLE / sum(x) END AS kappa "
            f"FROM pairs WHERE experiment_group = '{control}' GROUP BY ALL)"
        )
        kappa_join = "LEFT JOIN kappa k ON k.metric_name = p.metric_name" + by_join
    else:
        kappa_cte = (
            "kappa AS (SELECT experiment_uuid, metric_name, "
            "CASE WHEN sum(x) = 0 THEN NULL ELSE sum(y)::DOUBLE / sum(x) END AS kappa "
            f"FROM pairs WHERE experiment_group = '{control}' GROUP BY experiment_uuid, metric_name)"
        )
        kappa_join = (
            "LEFT JOIN kappa k ON k.metric_name = p.metric_name "
            "AND k.experiment_uuid IS NOT DISTINCT FROM p.experiment_uuid" + by_join
        )
    value = _value_expr(missing)
    ctes = [
        FUNNEL_CTE.format(events=events, lead=lead),
        _pairs_cte(metrics_source, by),
        kappa_cte,
        f"vals AS (SELECT p.*, k.kappa, {value} AS value FROM pairs p {kappa_join})",
        f"moments AS (SELECT {lead}experiment_uuid, experiment_group, metric_name, count(value) AS n, avg(value) AS mean, "
        "var_samp(value) AS variance, sum(x) AS sum_x, sum(y) AS sum_y FROM vals GROUP BY ALL)",
        f"paired AS (SELECT {a_lead}a.experiment_uuid, a.metric_name, "
        "CASE WHEN a.sum_x = 0 THEN NULL ELSE a.sum_y::DOUBLE / a.sum_x END AS val_a, "
        "CASE WHEN b.sum_x = 0 THEN NULL ELSE b.sum_y::DOUBLE / b.sum_x END AS val_b, "
        "a.n AS n_1, b.n AS n_2, a.mean AS mean_a, b.mean AS mean_b, a.variance AS var_a, b.variance AS var_b, "
        "a.variance / a.n AS va, b.variance / b.n AS vb "
        f"FROM moments a JOIN moments b ON a.experiment_uuid = b.experiment_uuid AND a.metric_name = b.metric_name{ab_join} "
        f"WHERE a.experiment_group = '{control}' AND b.experiment_group = '{treatment}' AND a.n > 0 AND b.n > 0)",
        "tests AS (SELECT *, CASE WHEN va + vb > 0 THEN (mean_a - mean_b) / sqrt(va + vb) END AS t, "
        "CASE WHEN va + vb > 0 THEN (va + vb) * (va + vb) / (va * va / (n_1 - 1) + vb * vb / (n_2 - 1)) END AS dof "
        "FROM paired)",
        f"pv AS (SELECT *, {P_VALUE_EXPR} AS p_value FROM tests)",
    ]
    selects = {
        "report": f"SELECT {lead}experiment_uuid, metric_name, val_a, val_b, CAST(n_1 AS BIGINT) AS n_1, "
        "CAST(n_2 AS BIGINT) AS n_2, p_value FROM pv",
        "welch": "SELECT experiment_uuid, metric_name, CAST(n_1 AS BIGINT) AS n_1, CAST(n_2 AS BIGINT) AS n_2, "
        "mean_a, mean_b, var_a, var_b, t, dof FROM tests",
        "p_values": "SELECT experiment_uuid, metric_name, t, dof, p_value FROM pv",
        "moments": "SELECT experiment_uuid, experiment_group, metric_name, CAST(n AS BIGINT) AS n, mean, variance "
        "FROM moments WHERE n > 0",
        "values": "SELECT experiment_uuid, experiment_group, user_uuid, metric_name, value FROM vals "
        "WHERE value IS NOT NULL",
    }
    return "WITH " + ", ".join(ctes) + " " + selects[output]


USER_STEP_COUNTS_SQL = (
    "SELECT experiment_uuid, experiment_group, user_uuid, event_name, "
    "CAST(count(DISTINCT event_uuid) AS BIGINT) AS n_events FROM funnel_events GROUP BY ALL"
)

USER_FUNNEL_SQL = "WITH " + FUNNEL_CTE.format(events="funnel_events", lead="") + " SELECT * FROM funnel"

METRIC_PAIRS_SQL = (
    "WITH " + FUNNEL_CTE.format(events="funnel_events", lead="") + ", " + _pairs_cte(ADJACENT_SOURCE)
    + " SELECT experiment_uuid, experiment_group, user_uuid, metric_name, x, y FROM pairs"
)

DISTINCT_EXPERIMENTS_SQL = "SELECT DISTINCT experiment_uuid FROM funnel_events"

LARGEST_EXPERIMENT_CTE = (
    "largest AS (SELECT experiment_uuid FROM funnel_events WHERE experiment_uuid IS NOT NULL "
    "GROUP BY experiment_uuid ORDER BY count(*) DESC, experiment_uuid LIMIT 1)"
)

COHORT_EVENTS_SQL = (
    "WITH " + LARGEST_EXPERIMENT_CTE + " SELECT event_uuid, event_name, experiment_uuid, experiment_group, "
    "user_uuid, event_ts AT TIME ZONE 'UTC' AS event_ts FROM funnel_events "
    "WHERE experiment_uuid = (SELECT experiment_uuid FROM largest) AND experiment_group = 'B'"
)

CONTROL_KAPPA_SQL = (
    "WITH " + FUNNEL_CTE.format(events="funnel_events", lead="") + ", " + _pairs_cte(ADJACENT_SOURCE)
    + ", m AS (SELECT * FROM (VALUES " + METRICS_VALUES + ") t(metric_name, d, n))"
    + " SELECT m.metric_name, CAST(sum(p.x) AS BIGINT) AS sum_x, CAST(sum(p.y) AS BIGINT) AS sum_y, "
    "CASE WHEN sum(p.x) = 0 THEN NULL ELSE sum(p.y)::DOUBLE / sum(p.x) END AS kappa "
    "FROM m LEFT JOIN pairs p ON p.metric_name = m.metric_name AND p.experiment_group = 'A' GROUP BY m.metric_name"
)

LINEARIZED_USER_FUNNEL_SQL = (
    "WITH " + FUNNEL_CTE.format(events="funnel_events", lead="") + ", " + _pairs_cte(ADJACENT_SOURCE)
    + ", kappa AS (SELECT metric_name, CASE WHEN sum(x) = 0 THEN NULL ELSE sum(y)::DOUBLE / sum(x) END AS kappa "
    "FROM pairs WHERE experiment_group = 'A' GROUP BY metric_name) "
    "SELECT f.*, "
    + ", ".join(
        f"CASE WHEN f.{x} IS NULL THEN NULL WHEN f.{y} IS NULL THEN 0.0 "
        f"ELSE f.{y} - (SELECT kappa FROM kappa WHERE metric_name = '{m}') * f.{x} END AS {m}_lin"
        for m, x, y in ADJACENT
    )
    + " FROM funnel f"
)

ARM_CONVERSION_SQL = (
    "WITH " + FUNNEL_CTE.format(events="funnel_events", lead="") + ", " + _pairs_cte(ADJACENT_SOURCE)
    + " SELECT experiment_uuid, experiment_group, metric_name, CAST(sum(x) AS BIGINT) AS sum_x, "
    "CAST(sum(y) AS BIGINT) AS sum_y, CASE WHEN sum(x) = 0 THEN NULL ELSE sum(y)::DOUBLE / sum(x) END AS conversion "
    "FROM pairs GROUP BY ALL"
)

ELIGIBLE_USER_VALUES_SQL = report_sql(output="values")
ARM_MOMENTS_SQL = report_sql(output="moments")
WELCH_TEST_SQL = report_sql(output="welch")
TWO_SIDED_P_VALUES_SQL = report_sql(output="p_values")
EXPERIMENT_REPORT_SQL = report_sql()
EXPERIMENT_REPORT_TEXTBOOK_SQL = report_sql(kappa_scope="experiment", missing="zero")
EXPERIMENT_REPORT_EXPERIMENT_KAPPA_SQL = report_sql(kappa_scope="experiment")
EXPERIMENT_REPORT_ZERO_FILL_SQL = report_sql(missing="zero")
ARM_PAIR_REPORT_SQL = report_sql(treatment="C")
REPORT_FROM_METRIC_TABLE_SQL = report_sql(
    metrics_source="SELECT metric_name, denominator_step, numerator_step FROM funnel_metrics"
)
SINGLE_EXPERIMENT_REPORT_SQL = (
    "WITH " + LARGEST_EXPERIMENT_CTE + ", r AS (" + EXPERIMENT_REPORT_SQL + ") "
    "SELECT * FROM r WHERE experiment_uuid = (SELECT experiment_uuid FROM largest)"
)

# --- Ingest -----------------------------------------------------------------

_FIELD = '(?:[^,"]|"[^"]*")*'
CSV_LINE_PATTERN = "^" + ",".join([f"({_FIELD})"] * 6) + "$"
_CLEAN_LINE = r"regexp_replace(line, '\r$', '')"


def _csv_value(i: int) -> str:
    raw = f"regexp_extract(clean, '{CSV_LINE_PATTERN}', {i})"
    return (
        f"nullif(CASE WHEN length({raw}) >= 2 AND starts_with({raw}, '\"') AND ends_with({raw}, '\"') "
        f"THEN substring({raw}, 2, length({raw}) - 2) ELSE {raw} END, '')"
    )


_CSV_DATA = (
    f"data AS (SELECT file_name, line_no, {_CLEAN_LINE} AS clean FROM csv_export_lines "
    f"WHERE line_no > 1 AND {_CLEAN_LINE} <> '')"
)
_EVENT_NAMES = ("event_uuid", "event_name", "experiment_uuid", "experiment_group", "user_uuid", "event_ts")

CSV_SCAN_SQL = (
    f"WITH {_CSV_DATA} SELECT "
    + ", ".join(f"{_csv_value(i)} AS {c}" for i, c in enumerate(_EVENT_NAMES, start=1))
    + f" FROM data WHERE regexp_full_match(clean, '{CSV_LINE_PATTERN}')"
)

QUARANTINE_CSV_LINES_SQL = (
    f"WITH {_CSV_DATA} SELECT file_name, line_no, clean AS line FROM data "
    f"WHERE NOT regexp_full_match(clean, '{CSV_LINE_PATTERN}')"
)

_JSON_OBJECT = "(CASE WHEN json_valid(data) THEN json_type(data::JSON) = 'OBJECT' ELSE false END)"

JSONL_SCAN_SQL = (
    "SELECT "
    + ", ".join(f"json_extract_string(data, '$.\"{c}\"') AS {c}" for c in _EVENT_NAMES)
    + f" FROM review_messages WHERE {_JSON_OBJECT}"
)

QUARANTINE_STREAM_PAYLOADS_SQL = (
    "SELECT message_id, publish_time AT TIME ZONE 'UTC' AS publish_time, data FROM review_messages "
    f"WHERE NOT coalesce({_JSON_OBJECT}, false)"
)

ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"


def iso_instant(expr: str) -> str:
    """DuckDB: ISO-8601 text to a UTC TIMESTAMP, NULL for anything else."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '{ISO_PATTERN}') THEN "
        f"try_cast(CASE WHEN regexp_matches({expr}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {expr} ELSE {expr} || 'Z' END "
        f"AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END"
    )


PARSE_EVENT_TIME_SQL = (
    f"WITH scan AS ({CSV_SCAN_SQL}), raw AS (SELECT DISTINCT event_ts AS raw FROM scan WHERE event_ts IS NOT NULL) "
    f"SELECT raw, {iso_instant('raw')} AS event_ts FROM raw"
)

FORMAT_EPOCH_MILLIS_SQL = (
    "WITH m AS (SELECT DISTINCT CAST(floor(epoch_us(event_ts) / 1000) AS BIGINT) AS millis FROM funnel_events "
    "WHERE event_ts IS NOT NULL) SELECT millis, strftime(TIMESTAMP '1970-01-01' + to_seconds(CAST(floor(millis / 1000) AS BIGINT)), "
    "'%Y-%m-%d %H:%M:%S') AS text FROM m"
)

# --- Quality and monitoring ---------------------------------------------------

VALIDATE_EVENT_ROWS_SQL = (
    "SELECT event_uuid, event_name, experiment_uuid, experiment_group, user_uuid, "
    "event_ts AT TIME ZONE 'UTC' AS event_ts, problem FROM (SELECT *, CASE WHEN event_uuid IS NULL OR event_name IS NULL "
    "OR experiment_uuid IS NULL OR experiment_group IS NULL OR user_uuid IS NULL OR event_ts IS NULL THEN 'null_field' "
    "WHEN event_name NOT IN (" + ", ".join(f"'{s}'" for s in STEP_NAMES) + ") THEN 'unknown_step' END AS problem "
    "FROM funnel_events) WHERE problem IS NOT NULL"
)

DUPLICATE_DELIVERY_SUMMARY_SQL = (
    "WITH r AS (SELECT experiment_uuid, count(*) AS n_rows, count(DISTINCT event_uuid) AS distinct_ids "
    "FROM funnel_events GROUP BY ALL), d AS (SELECT experiment_uuid, count(*) AS n_distinct "
    "FROM (SELECT DISTINCT * FROM funnel_events) GROUP BY ALL) "
    "SELECT r.experiment_uuid, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_distinct AS BIGINT) AS n_distinct, "
    "CAST(n_rows - n_distinct AS BIGINT) AS n_repeated, CAST(distinct_ids AS BIGINT) AS distinct_ids "
    "FROM r JOIN d ON r.experiment_uuid IS NOT DISTINCT FROM d.experiment_uuid"
)

CROSS_ARM_USERS_SQL = (
    "SELECT experiment_uuid, user_uuid, CAST(count_if(experiment_group = 'A') AS BIGINT) AS rows_a, "
    "CAST(count_if(experiment_group = 'B') AS BIGINT) AS rows_b FROM funnel_events "
    "WHERE experiment_uuid IS NOT NULL AND user_uuid IS NOT NULL GROUP BY ALL "
    "HAVING count_if(experiment_group = 'A') > 0 AND count_if(experiment_group = 'B') > 0"
)

FUNNEL_STEP_TOTALS_SQL = (
    "WITH " + FUNNEL_CTE.format(events="funnel_events", lead="") + ", long AS ("
    + " UNION ALL ".join(
        f"SELECT experiment_uuid, experiment_group, '{s}' AS step, {s} AS n FROM funnel" for s in STEP_NAMES
    )
    + ") SELECT experiment_uuid, experiment_group, step, CAST(count(n) AS BIGINT) AS users, "
    "CAST(sum(n) AS BIGINT) AS events FROM long GROUP BY ALL"
)


def _pair_count(step: str) -> str:
    return (
        f"CAST(count(DISTINCT CASE WHEN event_name = '{step}' AND event_uuid IS NOT NULL "
        f"THEN struct_pack(u := user_uuid, e := event_uuid) END) AS BIGINT) AS {step}"
    )


DAILY_ARM_CONVERSION_SQL = (
    "WITH c AS (SELECT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) AS day, experiment_uuid, experiment_group, "
    + ", ".join(_pair_count(s) for s in STEP_NAMES)
    + " FROM funnel_events WHERE event_ts IS NOT NULL AND experiment_uuid IS NOT NULL AND experiment_group IS NOT NULL "
    "GROUP BY ALL) "
    + " UNION ALL ".join(
        f"SELECT day, experiment_uuid, experiment_group, '{m}' AS metric_name, {x} AS den, {y} AS num, "
        f"CASE WHEN {x} = 0 THEN NULL ELSE {y}::DOUBLE / {x} END AS conversion FROM c"
        for m, x, y in ADJACENT
    )
)

CUMULATIVE_DAILY_REPORT_SQL = report_sql(
    events=(
        "(SELECT d.as_of, e.* FROM funnel_events e JOIN (SELECT DISTINCT CAST(event_ts AT TIME ZONE 'UTC' AS DATE) "
        "AS as_of FROM funnel_events WHERE event_ts IS NOT NULL) d "
        "ON e.event_ts IS NOT NULL AND CAST(e.event_ts AT TIME ZONE 'UTC' AS DATE) <= d.as_of)"
    ),
    by="as_of",
)

CORRECTED_REPORT_SQL = (
    f"WITH r AS ({EXPERIMENT_REPORT_SQL}), "
    "p AS (SELECT p_value, (SELECT count(p_value) FROM r) AS m, "
    "(SELECT count(*) FROM r s WHERE s.p_value <= r.p_value) AS k FROM r WHERE p_value IS NOT NULL), "
    "q AS (SELECT *, (SELECT min(p.p_value * p.m / p.k) FROM p WHERE p.p_value >= r.p_value) AS q_value FROM r) "
    "SELECT experiment_uuid, metric_name, val_a, val_b, p_value, q_value, q_value <= 0.05 AS significant FROM q"
)

UPLIFT_INTERVALS_SQL = (
    "WITH " + FUNNEL_CTE.format(events="funnel_events", lead="") + ", " + _pairs_cte(ADJACENT_SOURCE) + ", "
    "u AS (SELECT experiment_uuid, experiment_group, metric_name, coalesce(x, 0)::DOUBLE AS x, coalesce(y, 0)::DOUBLE AS y "
    "FROM pairs WHERE x IS NOT NULL OR y IS NOT NULL), "
    "r AS (SELECT experiment_uuid, experiment_group, metric_name, count(*) AS n, sum(x) AS sx, sum(y) / sum(x) AS val "
    "FROM u GROUP BY ALL HAVING sum(x) > 0), "
    "v AS (SELECT experiment_uuid, experiment_group, metric_name, n, val, "
    "CASE WHEN n > 1 THEN n / (n - 1.0) * sum((y - val * x) ** 2) / (sx * sx) END AS var "
    "FROM r JOIN u USING (experiment_uuid, experiment_group, metric_name) GROUP BY experiment_uuid, experiment_group, metric_name, n, val, sx) "
    "SELECT a.experiment_uuid, a.metric_name, a.n AS n_1, b.n AS n_2, a.val AS val_a, b.val AS val_b, b.val - a.val AS diff, "
    "b.val - a.val - 1.959964 * sqrt(a.var + b.var) AS low, b.val - a.val + 1.959964 * sqrt(a.var + b.var) AS high "
    "FROM v a JOIN v b ON a.experiment_uuid = b.experiment_uuid AND a.metric_name = b.metric_name "
    "WHERE a.experiment_group = 'A' AND b.experiment_group = 'B'"
)

_SAME_USER = "e.x = {0}.x AND e.g = {0}.g AND e.u = {0}.u"
TIME_TO_CONVERT_SQL = (
    "WITH e AS (SELECT experiment_uuid AS x, experiment_group AS g, user_uuid AS u, event_name AS s, epoch_us(event_ts) AS t FROM funnel_events "
    "WHERE experiment_uuid IS NOT NULL AND experiment_group IS NOT NULL AND user_uuid IS NOT NULL AND event_name IS NOT NULL AND event_ts IS NOT NULL), "
    f"t0 AS (SELECT x, g, u, min(t) FILTER (s = '{STEP_NAMES[0]}') AS t, NULL::BIGINT AS before FROM e GROUP BY ALL), "
    + ", ".join(
        f"t{i} AS (SELECT p.x, p.g, p.u, min(e.t) AS t, p.t AS before FROM t{i - 1} p LEFT JOIN e ON {_SAME_USER.format('p')} AND e.s = '{s}' AND e.t >= p.t GROUP BY ALL)"
        for i, s in enumerate(STEP_NAMES) if i
    )
    + " SELECT x AS experiment_uuid, g AS experiment_group, step, count(t) AS users, median((t - before) / 1e6) AS median_seconds FROM ("
    + " UNION ALL ".join(f"SELECT *, '{s}' AS step FROM t{i}" for i, s in enumerate(STEP_NAMES))
    + ") GROUP BY ALL"
)

EXPERIMENT_OVERLAP_SQL = (
    "WITH m AS (SELECT DISTINCT user_uuid AS u, experiment_uuid AS x, experiment_group AS g FROM funnel_events "
    "WHERE user_uuid IS NOT NULL AND experiment_uuid IS NOT NULL AND experiment_group IN ('A', 'B')), "
    "c AS (SELECT a.x AS experiment_1, b.x AS experiment_2, "
    + ", ".join(f"count_if(a.g = '{a}' AND b.g = '{b}')::BIGINT AS n_{a.lower()}{b.lower()}" for a in "AB" for b in "AB")
    + " FROM m a JOIN m b ON a.u = b.u AND a.x < b.x GROUP BY ALL), "
    "d AS (SELECT *, (n_aa + n_ab)::DOUBLE * (n_ba + n_bb) * (n_aa + n_ba) * (n_ab + n_bb) AS margins FROM c) "
    "SELECT * EXCLUDE margins, CASE WHEN margins > 0 THEN (n_aa + n_ab + n_ba + n_bb) * (n_aa * n_bb - n_ab * n_ba)::DOUBLE ** 2 / margins END AS chi_square FROM d"
)

_LOG = (
    "w AS (SELECT w.*, c.operation FROM event_writes w JOIN event_commits c USING (version)), "
    "o AS (SELECT DISTINCT version, experiment_uuid FROM w WHERE operation = 'overwrite')"
)
_REPLACED = "SELECT 1 FROM o r WHERE r.experiment_uuid IS NOT DISTINCT FROM w.experiment_uuid AND r.version > w.version"
EVENTS_AT_VERSION_SQL = (
    f"WITH {_LOG}, l AS (SELECT max(version) AS version FROM event_commits "
    "WHERE version < coalesce((SELECT max(version) FROM event_commits WHERE operation = 'overwrite'), 9223372036854775807)) "
    "SELECT event_uuid, event_name, experiment_uuid, experiment_group, user_uuid, event_ts FROM w "
    f"WHERE version <= (SELECT version FROM l) AND NOT EXISTS ({_REPLACED} AND r.version <= (SELECT version FROM l))"
)
OVERWRITE_LOSSES_SQL = (
    f"WITH {_LOG}, s AS (SELECT o.version, o.experiment_uuid, w.event_uuid, w.version = o.version AS own FROM o JOIN w "
    "ON w.experiment_uuid IS NOT DISTINCT FROM o.experiment_uuid AND w.version <= o.version "
    f"WHERE w.version = o.version OR NOT EXISTS ({_REPLACED} AND r.version < o.version)), "
    "i AS (SELECT version, experiment_uuid, event_uuid, count_if(NOT own) AS b, count_if(own) AS a FROM s GROUP BY ALL) "
    "SELECT version, experiment_uuid, sum(b)::BIGINT AS rows_before, sum(a)::BIGINT AS rows_after, "
    "count_if(event_uuid IS NOT NULL AND a = 0)::BIGINT AS ids_lost, count_if(event_uuid IS NOT NULL AND b = 0)::BIGINT AS ids_added FROM i GROUP BY ALL"
)

RECONCILE_FEEDS_SQL = (
    f"WITH c AS (SELECT DISTINCT experiment_uuid AS x, user_uuid AS u FROM ({CSV_SCAN_SQL}) WHERE event_name = 'order_placed'), "
    "m AS (SELECT DISTINCT message_id, CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS day, json_extract_string(data, '$.\"experiment_uuid\"') AS x, "
    f"json_extract_string(data, '$.\"user_uuid\"') AS u, json_extract_string(data, '$.\"event_name\"') AS s FROM review_messages WHERE {_JSON_OBJECT}), "
    "r AS (SELECT day, EXISTS (SELECT 1 FROM c WHERE c.x = m.x AND c.u = m.u) AS found FROM m WHERE s = 'review_written') "
    "SELECT day, count(*)::BIGINT AS reviews, count_if(NOT found)::BIGINT AS orphaned, count_if(NOT found) / count(*) AS orphaned_share FROM r GROUP BY ALL"
)

_STEP_ORDER = "list_position([" + ", ".join(f"'{s}'" for s in STEP_NAMES) + "], event_name)"
VISIT_EXITS_SQL = (
    f"WITH e AS (SELECT DISTINCT experiment_uuid, experiment_group, user_uuid, event_name, event_ts, {_STEP_ORDER} AS k FROM funnel_events "
    f"WHERE experiment_uuid IS NOT NULL AND experiment_group IS NOT NULL AND user_uuid IS NOT NULL AND event_ts IS NOT NULL AND {_STEP_ORDER} IS NOT NULL), "
    "g AS (SELECT *, coalesce(event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE, true) AS fresh FROM e WINDOW w AS (PARTITION BY experiment_uuid, experiment_group, user_uuid ORDER BY event_ts, k)), "
    "v AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY experiment_uuid, experiment_group, user_uuid ORDER BY event_ts, k ROWS UNBOUNDED PRECEDING) AS visit FROM g), "
    "s AS (SELECT experiment_uuid, experiment_group, list(DISTINCT event_name) AS steps, arg_max(event_name, (event_ts, k)) AS last FROM v GROUP BY experiment_uuid, experiment_group, user_uuid, visit) "
    "SELECT experiment_uuid, experiment_group, step, count_if(list_contains(steps, step))::BIGINT AS visits, count_if(last = step)::BIGINT AS exits "
    "FROM s, (SELECT unnest([" + ", ".join(f"'{s}'" for s in STEP_NAMES) + "]) AS step) GROUP BY ALL"
)
