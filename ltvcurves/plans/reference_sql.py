"""Reference SQL (DuckDB dialect) stating what the runnable queries return.

Each constant is a complete query over the input tables registered as views
under their own names (``weekly_subs``, ``region_priors``, ...). The tests
run them in DuckDB and compare with the Spark queries. The SQL is written
independently of the Spark plans: long-form rows, a recursive product for the
survival chain, plain joins and aggregates.
"""

from __future__ import annotations

CUTOFF = "DATE '2021-12-26'"
WINDOW_START = "DATE '2021-11-29'"


def _training_ctes(table: str, unit: str, horizon: int, near: int, recency: int, per_year: int,
                   cutoff: str = CUTOFF, shifted: bool = False) -> str:
    joined = f"joined_{unit}"
    amounts = f"[{', '.join(f'{unit}{p:02d}' for p in range(1, horizon + 1))}]"
    if shifted:
        amounts = (f"list_concat(list_filter({amounts}, lambda x: x IS NOT NULL AND x <> 0), "
                   f"list_resize([]::DOUBLE[], {horizon} - len(list_filter({amounts}, lambda x: x IS NOT NULL AND x <> 0)), 0.0))")
    return f"""
src AS (
  SELECT {joined} AS joined, country, network_operator, advertiser, {amounts} AS amts
  FROM {table} WHERE joined_date <= {cutoff}
),
long AS (
  SELECT joined, country, network_operator, advertiser, g.p AS period, amts[g.p] AS amount
  FROM src, (SELECT unnest(range(1, {horizon + 1})) AS p) g
),
lv AS (
  SELECT 1 AS level, country, NULL::VARCHAR AS network_operator, NULL::VARCHAR AS advertiser, joined, period, amount
  FROM long WHERE country IS NOT NULL AND joined IS NOT NULL
  UNION ALL
  SELECT 2, country, network_operator, NULL::VARCHAR, joined, period, amount
  FROM long WHERE country IS NOT NULL AND network_operator IS NOT NULL AND joined IS NOT NULL
  UNION ALL
  SELECT 3, country, network_operator, advertiser, joined, period, amount
  FROM long WHERE country IS NOT NULL AND network_operator IS NOT NULL AND advertiser IS NOT NULL
    AND joined IS NOT NULL
),
cohort AS (
  SELECT level, country, network_operator, advertiser, joined, period,
         avg(amount) AS mean_amount, count(amount) AS cnt
  FROM lv GROUP BY level, country, network_operator, advertiser, joined, period
),
csize AS (
  SELECT level, country, network_operator, advertiser, joined, cnt AS n, mean_amount AS raw_first
  FROM cohort WHERE period = 1
),
lstats AS (
  SELECT level, max(joined) AS newest, avg(raw_first) AS mean_first FROM csize GROUP BY level
),
imp AS (
  SELECT c.level, c.country, c.network_operator, c.advertiser, c.joined, c.period,
         CASE WHEN c.period = 1 AND c.mean_amount = 0 THEN s.mean_first ELSE c.mean_amount END AS m,
         (s.newest // 100 - c.joined // 100) * {per_year} + (s.newest % 100 - c.joined % 100) AS age
  FROM cohort c JOIN lstats s USING (level)
),
chain AS (
  WITH RECURSIVE ch(level, country, network_operator, advertiser, joined, period, s, prev_m) AS (
    SELECT level, country, network_operator, advertiser, joined, period, 1.0::DOUBLE, m
    FROM imp WHERE period = 1
    UNION ALL
    SELECT i.level, i.country, i.network_operator, i.advertiser, i.joined, i.period,
           ch.s * (i.m / NULLIF(ch.prev_m, 0)), i.m
    FROM ch JOIN imp i
      ON i.level = ch.level AND i.country IS NOT DISTINCT FROM ch.country
     AND i.network_operator IS NOT DISTINCT FROM ch.network_operator
     AND i.advertiser IS NOT DISTINCT FROM ch.advertiser AND i.joined = ch.joined
     AND i.period = ch.period + 1
  )
  SELECT * FROM ch
),
direct AS (
  SELECT i.level, i.country, i.network_operator, i.advertiser, i.joined, i.period,
         i.m / NULLIF(f.m, 0) AS s
  FROM imp i JOIN imp f
    ON f.period = 1 AND i.level = f.level AND i.country IS NOT DISTINCT FROM f.country
   AND i.network_operator IS NOT DISTINCT FROM f.network_operator
   AND i.advertiser IS NOT DISTINCT FROM f.advertiser AND i.joined = f.joined
),
ages AS (
  SELECT DISTINCT level, country, network_operator, advertiser, joined, age FROM imp
),
elig AS (
  SELECT a.level, a.country, a.network_operator, a.advertiser, a.joined, a.age, g.p AS period
  FROM ages a, (SELECT unnest(range(2, {horizon + 1})) AS p) g
  WHERE a.age >= g.p AND (g.p > {near} OR a.age <= g.p + {recency})
)"""


def _model_tail(survival: str, horizon: int = 52) -> str:
    return f"""
cand AS (
  SELECT e.level, e.country, e.network_operator, e.advertiser, e.period,
         avg(v.s) AS rate, sum(z.n) AS vol
  FROM elig e
  JOIN {survival} v ON v.level = e.level AND v.country IS NOT DISTINCT FROM e.country
   AND v.network_operator IS NOT DISTINCT FROM e.network_operator
   AND v.advertiser IS NOT DISTINCT FROM e.advertiser AND v.joined = e.joined AND v.period = e.period
  JOIN csize z ON z.level = e.level AND z.country IS NOT DISTINCT FROM e.country
   AND z.network_operator IS NOT DISTINCT FROM e.network_operator
   AND z.advertiser IS NOT DISTINCT FROM e.advertiser AND z.joined = e.joined
  GROUP BY e.level, e.country, e.network_operator, e.advertiser, e.period
),
firstp AS (SELECT level, min(period) AS p FROM elig GROUP BY level),
keys AS (SELECT DISTINCT level, country, network_operator, advertiser FROM elig),
kept AS (
  SELECT DISTINCT e.level, e.country, e.network_operator, e.advertiser
  FROM elig e JOIN firstp f ON e.level = f.level AND e.period = f.p
),
grid AS (
  SELECT k.level, k.country, k.network_operator, k.advertiser, g.p AS period,
         k2.level IS NOT NULL AS kept
  FROM keys k
  LEFT JOIN kept k2 ON k2.level = k.level AND k2.country IS NOT DISTINCT FROM k.country
   AND k2.network_operator IS NOT DISTINCT FROM k.network_operator
   AND k2.advertiser IS NOT DISTINCT FROM k.advertiser,
  (SELECT unnest(range(2, {horizon + 1})) AS p) g
),
candidates AS (
  SELECT g.level, g.country, g.network_operator, g.advertiser, g.period,
         coalesce(c.rate, 0.0) AS rate, coalesce(c.vol, 0) * pow(10, g.level) AS weight, g.kept
  FROM grid g LEFT JOIN cand c
    ON c.level = g.level AND c.country IS NOT DISTINCT FROM g.country
   AND c.network_operator IS NOT DISTINCT FROM g.network_operator
   AND c.advertiser IS NOT DISTINCT FROM g.advertiser AND c.period = g.period
),
model AS (
  SELECT level, country, network_operator, advertiser, period, rate, weight FROM candidates WHERE kept
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts)


WEEKLY_TRAINING = _training_ctes("weekly_subs", "week", 52, 26, 4, 52)
MONTHLY_TRAINING = _training_ctes("monthly_subs", "month", 12, 6, 1, 12)

WEEKLY_MODEL_SQL = _with(WEEKLY_TRAINING, _model_tail("chain")) + "\nSELECT * FROM model"
MONTHLY_MODEL_SQL = _with(MONTHLY_TRAINING, _model_tail("chain", 12)) + "\nSELECT * FROM model"
WEEKLY_CANDIDATES_SQL = _with(WEEKLY_TRAINING, _model_tail("chain")) + "\nSELECT * FROM candidates"
DIRECT_SURVIVAL_MODEL_SQL = _with(WEEKLY_TRAINING, _model_tail("direct")) + "\nSELECT * FROM model"
LATE_BILL_MODEL_SQL = _with(_training_ctes("weekly_subs", "week", 52, 26, 4, 52, shifted=True),
                            _model_tail("chain")) + "\nSELECT * FROM model"

COHORT_STATS_SQL = _with(WEEKLY_TRAINING) + """
SELECT c.level, c.country, c.network_operator, c.advertiser, c.joined AS joined_week, c.period,
       z.n AS cohort_size, c.mean_amount
FROM cohort c JOIN csize z ON z.level = c.level AND z.country IS NOT DISTINCT FROM c.country
 AND z.network_operator IS NOT DISTINCT FROM c.network_operator
 AND z.advertiser IS NOT DISTINCT FROM c.advertiser AND z.joined = c.joined"""

LEVEL_STATS_SQL = _with(WEEKLY_TRAINING) + """
SELECT level, newest AS newest_week, mean_first FROM lstats"""

COHORT_AGE_SQL = _with(WEEKLY_TRAINING) + """
SELECT level, country, network_operator, advertiser, joined AS joined_week, age FROM ages"""

FIRST_PERIOD_IMPUTATION_SQL = _with(WEEKLY_TRAINING) + """
SELECT i.level, i.country, i.network_operator, i.advertiser, i.joined AS joined_week, i.m AS mean_first,
       coalesce(z.raw_first = 0, false) AS imputed
FROM imp i JOIN csize z ON z.level = i.level AND z.country IS NOT DISTINCT FROM i.country
 AND z.network_operator IS NOT DISTINCT FROM i.network_operator
 AND z.advertiser IS NOT DISTINCT FROM i.advertiser AND z.joined = i.joined
WHERE i.period = 1"""

SURVIVAL_CHAIN_SQL = _with(WEEKLY_TRAINING) + """
SELECT level, country, network_operator, advertiser, joined AS joined_week, period, s AS survival FROM chain"""

DIRECT_SURVIVAL_SQL = _with(WEEKLY_TRAINING) + """
SELECT level, country, network_operator, advertiser, joined AS joined_week, period, s AS survival FROM direct"""

RETENTION_RATIO_SQL = _with(WEEKLY_TRAINING) + """
SELECT level, country, network_operator, advertiser, joined AS joined_week, period,
       CASE WHEN period = 1 THEN 1.0
            ELSE m / NULLIF(lag(m) OVER (PARTITION BY level, country, network_operator, advertiser, joined
                                         ORDER BY period), 0) END AS ratio
FROM imp"""

ELIGIBLE_COHORTS_SQL = _with(WEEKLY_TRAINING) + """
SELECT level, country, network_operator, advertiser, joined AS joined_week, period FROM elig"""

DAMP_SMALL_COHORTS_SQL = _with(WEEKLY_TRAINING, _model_tail("chain")) + """
SELECT m.level, m.country, m.network_operator, m.advertiser, m.period, m.rate,
       CASE WHEN m.level > 1 AND c.weight / 10 > 0
             AND (m.weight / pow(10, m.level)) / (c.weight / 10) < 0.1
            THEN m.weight / 100 ELSE m.weight END AS weight
FROM model m LEFT JOIN model c ON c.level = 1 AND c.country = m.country AND c.period = m.period"""

MONTHLY_MODEL_WIDE_SQL = _with(MONTHLY_TRAINING, _model_tail("chain", 12)) + """
SELECT level, country, network_operator, advertiser,
""" + ",\n".join(
    f"  coalesce(max(weight) FILTER (WHERE period = {p}), 0.0) AS weight{p:02d}" for p in range(2, 13)
) + ",\n  1.0 AS rate_month01_cum,\n" + ",\n".join(
    f"  coalesce(max(rate) FILTER (WHERE period = {p}), 0.0) AS rate_month{p:02d}_cum" for p in range(2, 13)
) + "\nFROM model GROUP BY level, country, network_operator, advertiser"


def _scoring_ctes(table: str, unit: str, horizon: int, start: str = WINDOW_START) -> str:
    first = f"{unit}01"
    model_join = {
        1: "m.country = s.country",
        2: "m.country = s.country AND m.network_operator = s.network_operator",
        3: "m.country = s.country AND m.network_operator = s.network_operator AND m.advertiser = s.advertiser",
    }
    levels = "\n".join(
        f"  UNION ALL SELECT s.tracking_id, {lv}, m.period, m.rate, m.weight FROM scored s "
        f"JOIN model m ON m.level = {lv} AND {cond}" for lv, cond in model_join.items())
    return f"""
win AS (SELECT * FROM {table} WHERE joined_date BETWEEN {start} AND {CUTOFF}),
dist AS (SELECT DISTINCT * FROM win),
okids AS (SELECT tracking_id FROM dist GROUP BY tracking_id HAVING count(*) = 1),
scored AS (SELECT d.* FROM dist d JOIN okids USING (tracking_id)),
pri AS (SELECT region, period, rate, weight FROM region_priors WHERE periodicity = '{unit}'),
sources AS (
  SELECT s.tracking_id, 0 AS source, p.period, p.rate, p.weight FROM scored s JOIN pri p ON p.region = s.region
{levels}
),
bl AS (SELECT tracking_id, period, sum(rate * weight) AS rw, sum(weight) AS w FROM sources GROUP BY tracking_id, period),
sgrid AS (
  SELECT s.tracking_id, coalesce(s.{first}, 0.0) AS first, g.p AS period
  FROM scored s, (SELECT unnest(range(2, {horizon + 1})) AS p) g
),
fc AS (
  SELECT g.tracking_id, g.first, g.period,
         CASE WHEN coalesce(b.w, 0) = 0 THEN 0.0 ELSE g.first * b.rw / b.w END AS amount
  FROM sgrid g LEFT JOIN bl b ON b.tracking_id = g.tracking_id AND b.period = g.period
),
fc2 AS (SELECT *, CASE WHEN first = 0 THEN 0.0 ELSE amount / first END AS final FROM fc),
job AS (
  SELECT tracking_id, any_value(first) AS first_amount,
         list_prepend(any_value(first), list(amount ORDER BY period)) AS forecast,
         list(final ORDER BY period) AS finals,
         any_value(first) + sum(amount) AS ltv, 1 + sum(final) AS lifetime
  FROM fc2 GROUP BY tracking_id
),
pred AS (SELECT s.*, j.first_amount, j.forecast, j.finals, j.ltv, j.lifetime FROM scored s JOIN job j USING (tracking_id)),
matches AS (
  SELECT s.tracking_id,
         EXISTS (SELECT 1 FROM pri p WHERE p.region = s.region) AS prior,
         EXISTS (SELECT 1 FROM model m WHERE m.level = 1 AND {model_join[1]}) AS level1,
         EXISTS (SELECT 1 FROM model m WHERE m.level = 2 AND {model_join[2]}) AS level2,
         EXISTS (SELECT 1 FROM model m WHERE m.level = 3 AND {model_join[3]}) AS level3
  FROM scored s
)"""


def _report_ctes(unit: str, horizon: int) -> str:
    joined = f"joined_{unit}"
    dims6 = f"{joined}, region, country, network_operator, advertiser, periodicity"
    dims8 = f"{joined}, region, country, network_operator, pid, advertiser, advertiser_id, periodicity"
    order = "try_cast(tracking_id AS BIGINT) IS NULL, try_cast(tracking_id AS BIGINT), tracking_id"
    labels = ", ".join(f"'rate{p:02d}final'" for p in range(1, horizon + 1))
    return f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {dims8} ORDER BY {order}) AS rn FROM pred
),
finals AS (
  SELECT {dims8}, finals AS rates, 1 + list_sum(finals) AS lifetime, tracking_id FROM ranked WHERE rn = 1
),
alive AS (
  SELECT *, row_number() OVER (PARTITION BY {dims6} ORDER BY {order}) AS rn FROM finals WHERE rates[1] <> 0
),
dcurves AS (SELECT {dims6}, rates FROM alive WHERE rn = 1),
wlong AS (
  SELECT {dims6}, g.p AS p, CASE WHEN g.p = 1 THEN 1.0 ELSE rates[g.p - 1] END AS rates
  FROM dcurves, (SELECT unnest(range(1, {horizon + 1})) AS p) g
),
wcurves AS (
  SELECT {dims6}, [{labels}][p] AS period, rates,
         sum(rates) OVER (PARTITION BY {dims6} ORDER BY p ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS lifetime
  FROM wlong
),
complete AS (
  SELECT * FROM pred WHERE {joined} IS NOT NULL AND region IS NOT NULL AND country IS NOT NULL
    AND network_operator IS NOT NULL AND advertiser IS NOT NULL AND periodicity IS NOT NULL
),
cube AS (
  SELECT {dims6}, 'final-curves' AS model_version, sum(ltv) AS amount, count(DISTINCT tracking_id) AS volume
  FROM complete GROUP BY {dims6}
),
costs_op AS (
  SELECT network_operator, advertiser, country, avg(payout) AS payout FROM payout_costs
  WHERE network_operator IS NOT NULL AND advertiser IS NOT NULL AND country IS NOT NULL
  GROUP BY network_operator, advertiser, country
),
costs_adv AS (
  SELECT advertiser, country, avg(payout) AS payout FROM payout_costs
  WHERE advertiser IS NOT NULL AND country IS NOT NULL GROUP BY advertiser, country
),
costs_cty AS (
  SELECT country, avg(payout) AS payout FROM payout_costs WHERE country IS NOT NULL GROUP BY country
),
fallback AS (
  SELECT c.*, coalesce(o.payout, a.payout, t.payout) AS payout,
         CASE WHEN o.payout IS NOT NULL THEN 'operator' WHEN a.payout IS NOT NULL THEN 'advertiser'
              WHEN t.payout IS NOT NULL THEN 'country' ELSE 'none' END AS matched
  FROM cube c
  LEFT JOIN costs_op o ON o.network_operator = c.network_operator AND o.advertiser = c.advertiser
                      AND o.country = c.country
  LEFT JOIN costs_adv a ON a.advertiser = c.advertiser AND a.country = c.country
  LEFT JOIN costs_cty t ON t.country = c.country
)"""


WEEKLY_SCORING = _scoring_ctes("weekly_subs", "week", 52)
MONTHLY_SCORING = _scoring_ctes("monthly_subs", "month", 12)
WEEKLY_BASE = _with(WEEKLY_TRAINING, _model_tail("chain"), WEEKLY_SCORING)
MONTHLY_BASE = _with(MONTHLY_TRAINING, _model_tail("chain", 12), MONTHLY_SCORING)
WEEKLY_REPORTS = _with(WEEKLY_TRAINING, _model_tail("chain"), WEEKLY_SCORING, _report_ctes("week", 52))
MONTHLY_REPORTS = _with(MONTHLY_TRAINING, _model_tail("chain", 12), MONTHLY_SCORING, _report_ctes("month", 12))

WEEKLY_SCORING_JOB_SQL = WEEKLY_BASE + "\nSELECT tracking_id, first_amount, forecast, ltv, lifetime FROM job"
MONTHLY_SCORING_JOB_SQL = MONTHLY_BASE + "\nSELECT tracking_id, first_amount, forecast, ltv, lifetime FROM job"

CURVE_MATCHES_SQL = WEEKLY_BASE + "\nSELECT * FROM matches"

UNFORECASTABLE_ROWS_SQL = WEEKLY_BASE + """
SELECT p.tracking_id,
       CASE WHEN p.week01 IS NULL OR p.week01 = 0 THEN 'no_first_payment'
            WHEN NOT (m.prior OR m.level1 OR m.level2 OR m.level3) THEN 'no_source' END AS reason,
       p.ltv
FROM pred p JOIN matches m USING (tracking_id)
WHERE p.week01 IS NULL OR p.week01 = 0 OR NOT (m.prior OR m.level1 OR m.level2 OR m.level3)"""

COUNTRY_LTV_RECENT_SQL = MONTHLY_BASE + """
SELECT country, count(*) AS subscriptions, sum(ltv) AS total_ltv FROM pred GROUP BY country"""

SUBSCRIPTION_FORECAST_LONG_SQL = WEEKLY_BASE + """
SELECT tracking_id, joined_week, region, country, network_operator, pid, advertiser, advertiser_id, periodicity,
       price_point, g.p AS period, forecast[g.p] AS amount, 'final-curves' AS model_version
FROM pred, (SELECT unnest(range(1, 53)) AS p) g"""

LEVEL_CONTRIBUTIONS_SQL = WEEKLY_BASE + """
SELECT s.tracking_id, k.source, g.p AS period,
       coalesce(coalesce(s.week01, 0.0) * x.rate * x.weight, 0.0) AS contribution,
       coalesce(x.weight, 0.0) AS weight
FROM scored s, (SELECT unnest(range(0, 4)) AS source) k, (SELECT unnest(range(2, 53)) AS p) g
LEFT JOIN sources x ON x.tracking_id = s.tracking_id AND x.source = k.source AND x.period = g.p"""

BLENDED_RATES_SQL = WEEKLY_BASE + """,
combos AS (SELECT DISTINCT region, country, network_operator, advertiser FROM scored),
csrc AS (
  SELECT c.*, p.period, p.rate, p.weight FROM combos c JOIN pri p ON p.region = c.region
  UNION ALL SELECT c.*, m.period, m.rate, m.weight FROM combos c JOIN model m ON m.level = 1 AND m.country = c.country
  UNION ALL SELECT c.*, m.period, m.rate, m.weight FROM combos c JOIN model m
    ON m.level = 2 AND m.country = c.country AND m.network_operator = c.network_operator
  UNION ALL SELECT c.*, m.period, m.rate, m.weight FROM combos c JOIN model m
    ON m.level = 3 AND m.country = c.country AND m.network_operator = c.network_operator
   AND m.advertiser = c.advertiser
),
cbl AS (
  SELECT region, country, network_operator, advertiser, period, sum(rate * weight) AS rw, sum(weight) AS w
  FROM csrc GROUP BY ALL
)
SELECT c.region, c.country, c.network_operator, c.advertiser, g.p AS period,
       CASE WHEN coalesce(b.w, 0) = 0 THEN 0.0 ELSE b.rw / b.w END AS rate, coalesce(b.w, 0.0) AS total_weight
FROM combos c, (SELECT unnest(range(2, 53)) AS p) g
LEFT JOIN cbl b ON b.region IS NOT DISTINCT FROM c.region AND b.country IS NOT DISTINCT FROM c.country
 AND b.network_operator IS NOT DISTINCT FROM c.network_operator
 AND b.advertiser IS NOT DISTINCT FROM c.advertiser AND b.period = g.p"""

MONTHLY_PREDICTION_EXPORT_SQL = MONTHLY_BASE + "\nSELECT tracking_id, " + ", ".join(
    f"forecast[{p}] AS month{p:02d}" for p in range(1, 13)) + ", " + ", ".join(
    f"finals[{p - 1}] AS rate{p:02d}final" for p in range(2, 13)) + " FROM pred"

FINAL_CURVES_SQL = WEEKLY_REPORTS + """
SELECT joined_week, region, country, network_operator, pid, advertiser, advertiser_id, periodicity, rates, lifetime
FROM finals"""

DISTINCT_CURVES_SQL = WEEKLY_REPORTS + "\nSELECT * FROM dcurves"
WEIGHTED_CURVES_SQL = WEEKLY_REPORTS + "\nSELECT * FROM wcurves"

LATEST_CURVES_SQL = WEEKLY_REPORTS + """,
pick AS (
  SELECT *, row_number() OVER (PARTITION BY country, network_operator
           ORDER BY joined_week DESC, region ASC NULLS FIRST, advertiser ASC NULLS FIRST,
                    periodicity ASC NULLS FIRST) AS rn
  FROM dcurves
)
SELECT w.country, w.network_operator, w.joined_week, w.region, w.advertiser, w.periodicity, w.period, w.rates
FROM wcurves w JOIN pick k ON k.rn = 1 AND w.joined_week = k.joined_week
 AND w.region IS NOT DISTINCT FROM k.region AND w.country IS NOT DISTINCT FROM k.country
 AND w.network_operator IS NOT DISTINCT FROM k.network_operator
 AND w.advertiser IS NOT DISTINCT FROM k.advertiser AND w.periodicity IS NOT DISTINCT FROM k.periodicity"""

PERIOD_FORECAST_SQL = WEEKLY_REPORTS + """
SELECT joined_week, region, country, network_operator, advertiser, periodicity, 'final-curves' AS model_version,
       g.p AS period, sum(forecast[g.p]) AS prediction
FROM complete, (SELECT unnest(range(1, 53)) AS p) g
GROUP BY joined_week, region, country, network_operator, advertiser, periodicity, g.p"""

LTV_CUBE_SQL = WEEKLY_REPORTS + "\nSELECT * FROM cube"

PAYOUT_FALLBACK_SQL = WEEKLY_REPORTS + """
SELECT joined_week, region, country, network_operator, advertiser, periodicity, model_version, payout, matched
FROM fallback"""

CUBE_WITH_PAYOUT_SQL = WEEKLY_REPORTS + """
SELECT CAST(joined_week AS VARCHAR) AS joined_week, region, country, network_operator, advertiser, periodicity,
       amount, model_version, volume, coalesce(payout, 0.0) AS payout
FROM fallback"""

PAYOUT_BY_LEVEL_SQL = """
SELECT 'operator' AS level, network_operator, advertiser, country, avg(payout) AS payout FROM payout_costs
WHERE network_operator IS NOT NULL AND advertiser IS NOT NULL AND country IS NOT NULL
GROUP BY network_operator, advertiser, country
UNION ALL
SELECT 'advertiser', NULL, advertiser, country, avg(payout) FROM payout_costs
WHERE advertiser IS NOT NULL AND country IS NOT NULL GROUP BY advertiser, country
UNION ALL
SELECT 'country', NULL, NULL, country, avg(payout) FROM payout_costs WHERE country IS NOT NULL GROUP BY country"""

_CASCADE = """,
base AS (SELECT joined_week, country, network_operator, advertiser, periodicity, amount, volume,
                coalesce(payout, 0.0) AS payout FROM fallback),
l5 AS (SELECT joined_week, country, network_operator, advertiser, periodicity, sum(amount) AS amount,
              sum(volume) AS volume, avg(payout) AS payout FROM base GROUP BY ALL),
l4 AS (SELECT joined_week, country, network_operator, advertiser, sum(amount) AS amount, sum(volume) AS volume,
              avg(payout) AS payout FROM l5 GROUP BY ALL),
l3 AS (SELECT joined_week, country, network_operator, sum(amount) AS amount, sum(volume) AS volume,
              avg(payout) AS payout FROM l4 GROUP BY ALL),
l2 AS (SELECT joined_week, country, sum(amount) AS amount, sum(volume) AS volume, avg(payout) AS payout
       FROM l3 GROUP BY ALL),
roll AS (
  SELECT 'periodicity' AS level, joined_week, country, network_operator, advertiser, periodicity,
         amount, volume, payout FROM l5
  UNION ALL SELECT 'advertiser', joined_week, country, network_operator, advertiser, NULL, amount, volume, payout
  FROM l4
  UNION ALL SELECT 'network_operator', joined_week, country, network_operator, NULL, NULL, amount, volume, payout
  FROM l3
  UNION ALL SELECT 'country', joined_week, country, NULL, NULL, NULL, amount, volume, payout FROM l2
)"""

CASCADE_ROLLUP_SQL = WEEKLY_REPORTS + _CASCADE + "\nSELECT * FROM roll"

JOIN_TOTALS_SQL = """
SELECT 'periodicity' AS level, joined_week, country, network_operator, advertiser, periodicity, sum(joins) AS joins
FROM join_counts WHERE joined_week IS NOT NULL AND country IS NOT NULL AND network_operator IS NOT NULL
  AND advertiser IS NOT NULL AND periodicity IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'advertiser', joined_week, country, network_operator, advertiser, NULL, sum(joins) FROM join_counts
WHERE joined_week IS NOT NULL AND country IS NOT NULL AND network_operator IS NOT NULL AND advertiser IS NOT NULL
GROUP BY joined_week, country, network_operator, advertiser
UNION ALL
SELECT 'network_operator', joined_week, country, network_operator, NULL, NULL, sum(joins) FROM join_counts
WHERE joined_week IS NOT NULL AND country IS NOT NULL AND network_operator IS NOT NULL
GROUP BY joined_week, country, network_operator
UNION ALL
SELECT 'country', joined_week, country, NULL, NULL, NULL, sum(joins) FROM join_counts
WHERE joined_week IS NOT NULL AND country IS NOT NULL GROUP BY joined_week, country"""

PMAX_REPORT_SQL = WEEKLY_REPORTS + _CASCADE + f""",
totals AS ({JOIN_TOTALS_SQL})
SELECT r.level, r.joined_week, r.country, r.network_operator, r.advertiser, r.periodicity, r.amount, r.volume,
       r.payout, t.joins,
       coalesce(r.amount / NULLIF(r.volume, 0), 0.0) AS bltv,
       coalesce(r.amount * r.payout / NULLIF(r.volume, 0), 0.0) AS maxcpa,
       coalesce(r.amount / NULLIF(t.joins, 0), 0.0) AS jltv,
       coalesce(r.amount * r.payout / NULLIF(t.joins, 0), 0.0) AS maxcpo
FROM roll r LEFT JOIN totals t ON t.level = r.level AND t.joined_week IS NOT DISTINCT FROM r.joined_week
 AND t.country IS NOT DISTINCT FROM r.country AND t.network_operator IS NOT DISTINCT FROM r.network_operator
 AND t.advertiser IS NOT DISTINCT FROM r.advertiser AND t.periodicity IS NOT DISTINCT FROM r.periodicity"""

AS_OF_SPLIT_SQL = f"""
SELECT 'train' AS split, joined_week, count(*) AS rows FROM weekly_subs WHERE joined_date <= {CUTOFF}
GROUP BY joined_week
UNION ALL
SELECT 'score', joined_week, count(*) FROM weekly_subs WHERE joined_date BETWEEN {WINDOW_START} AND {CUTOFF}
GROUP BY joined_week"""

WEEK_CODE_CHECK_SQL = """
SELECT joined_week, CAST(isoyear(joined_date) * 100 + week(joined_date) AS INTEGER) AS iso, count(*) AS rows
FROM weekly_subs
WHERE joined_date IS NOT NULL AND joined_week IS NOT NULL
  AND joined_week <> isoyear(joined_date) * 100 + week(joined_date)
GROUP BY ALL"""

EXTRACT_VALIDATION_SQL = """
WITH per_id AS (
  SELECT tracking_id, count(*) AS n,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM weekly_subs w2 WHERE w2.tracking_id = w.tracking_id)) AS nd
  FROM weekly_subs w GROUP BY tracking_id
)
SELECT tracking_id, 'duplicate_id' AS reason, n AS rows FROM per_id WHERE n > 1 AND nd = 1
UNION ALL SELECT tracking_id, 'conflicting_id', n FROM per_id WHERE nd > 1
UNION ALL SELECT tracking_id, 'missing_key', count(*) FROM weekly_subs
  WHERE joined_week IS NULL OR country IS NULL GROUP BY tracking_id
UNION ALL SELECT tracking_id, 'week_mismatch', count(*) FROM weekly_subs
  WHERE joined_date IS NOT NULL AND joined_week <> isoyear(joined_date) * 100 + week(joined_date)
  GROUP BY tracking_id"""

SHIFT_LATE_BILLS_SQL = """
WITH a AS (SELECT tracking_id, joined_week, [""" + ", ".join(f"week{p:02d}" for p in range(1, 53)) + """] AS v
           FROM weekly_subs)
SELECT tracking_id, joined_week,
       list_concat(list_filter(v, lambda x: x IS NOT NULL AND x <> 0),
                   list_resize([]::DOUBLE[], 52 - len(list_filter(v, lambda x: x IS NOT NULL AND x <> 0)), 0.0))
       AS amounts
FROM a"""

EXTRACT_CSV_ROUND_TRIP_SQL = """
SELECT tracking_id, joined_date, joined_week, region, country, network_operator, pid, advertiser, advertiser_id,
       periodicity, price_point, [""" + ", ".join(f"week{p:02d}" for p in range(1, 53)) + """] AS amounts
FROM weekly_subs"""


def _ledger_sql(unit: str, horizon: int, signups: str = "signups", billings: str = "billings") -> str:
    if unit == "week":
        period = ("1 + CAST(date_diff('day', date_trunc('week', CAST(s.joined_at AS DATE)), "
                  "date_trunc('week', CAST(b.billed_at AS DATE))) / 7 AS INTEGER)")
        code = "isoyear(CAST(s.joined_at AS DATE)) * 100 + week(CAST(s.joined_at AS DATE))"
    else:
        period = ("1 + (year(b.billed_at) - year(s.joined_at)) * 12 + (month(b.billed_at) - month(s.joined_at))")
        code = "year(s.joined_at) * 100 + month(s.joined_at)"
    return f"""
WITH bills AS (SELECT DISTINCT billing_id, tracking_id, billed_at, amount FROM {billings}),
s AS (SELECT * FROM {signups} WHERE periodicity = '{unit}'),
per AS (
  SELECT s.tracking_id, {period} AS period, coalesce(b.amount, 0.0) AS amount
  FROM s s JOIN bills b ON b.tracking_id = s.tracking_id
),
sums AS (SELECT tracking_id, period, sum(amount) AS amount FROM per WHERE period BETWEEN 1 AND {horizon}
         GROUP BY ALL),
grid AS (SELECT s.tracking_id, g.p FROM s s, (SELECT unnest(range(1, {horizon + 1})) AS p) g),
arr AS (
  SELECT grid.tracking_id, list(coalesce(x.amount, 0.0) ORDER BY grid.p) AS amounts
  FROM grid LEFT JOIN sums x ON x.tracking_id = grid.tracking_id AND x.period = grid.p
  GROUP BY grid.tracking_id
)
SELECT s.tracking_id, CAST(s.joined_at AS DATE) AS joined_date, CAST({code} AS INTEGER) AS joined_{unit},
       s.region, s.country, s.network_operator, s.pid, s.advertiser, s.advertiser_id, s.periodicity, s.price_point,
       arr.amounts
FROM s s JOIN arr USING (tracking_id)"""


WEEKLY_LEDGER_SERIES_SQL = _ledger_sql("week", 52)
MONTHLY_LEDGER_SERIES_SQL = _ledger_sql("month", 12)

LATE_BILLINGS_SQL = """
SELECT DISTINCT billing_id, tracking_id, billed_at, received_at,
       date_diff('microsecond', billed_at, received_at) / 3.6e9 AS delay_hours
FROM billings WHERE received_at > billed_at + INTERVAL 72 HOUR"""

_CURVE_KEY = "joined_week, region, country, network_operator, advertiser, periodicity, period"

CURVE_HISTORY_SQL = f"SELECT DISTINCT {_CURVE_KEY}, rates, lifetime FROM curve_loads"

CURVE_PUBLISH_SQL = f"""
SELECT {_CURVE_KEY}, rates, lifetime FROM (
  SELECT *, row_number() OVER (PARTITION BY {_CURVE_KEY} ORDER BY loaded_at DESC, load_id DESC) AS rn
  FROM curve_loads) WHERE rn = 1"""

CURVE_SNAPSHOT_AS_OF_SQL = f"""
SELECT {_CURVE_KEY}, rates, lifetime FROM (
  SELECT *, row_number() OVER (PARTITION BY {_CURVE_KEY} ORDER BY loaded_at DESC, load_id DESC) AS rn
  FROM curve_loads WHERE loaded_at <= TIMESTAMP '2021-06-30 00:00:00') WHERE rn = 1"""

COST_PUBLISH_SQL = "SELECT DISTINCT network_operator, advertiser, country, payout FROM payout_costs"

WEEKLY_REFRESH_SQL = WEIGHTED_CURVES_SQL
MONTHLY_REFRESH_SQL = MONTHLY_REPORTS + "\nSELECT * FROM wcurves"

BILLING_STREAM_DEDUP_SQL = "SELECT DISTINCT billing_id, tracking_id, billed_at, amount, received_at FROM billings"

BILLING_STREAM_SERIES_SQL = """
WITH bills AS (SELECT DISTINCT billing_id, tracking_id, billed_at, amount FROM billings),
per AS (
  SELECT b.tracking_id, b.billing_id, b.amount,
         CASE WHEN s.periodicity = 'week'
              THEN 1 + CAST(date_diff('day', date_trunc('week', CAST(s.joined_at AS DATE)),
                                      date_trunc('week', CAST(b.billed_at AS DATE))) / 7 AS INTEGER)
              WHEN s.periodicity = 'month'
              THEN 1 + (year(b.billed_at) - year(s.joined_at)) * 12 + (month(b.billed_at) - month(s.joined_at))
         END AS period,
         CASE WHEN s.periodicity = 'week' THEN 52 ELSE 12 END AS horizon
  FROM bills b JOIN signups s ON s.tracking_id = b.tracking_id
)
SELECT tracking_id, CAST(period AS INTEGER) AS period, sum(amount) AS revenue, count(DISTINCT billing_id) AS bills
FROM per WHERE period BETWEEN 1 AND horizon GROUP BY tracking_id, period"""

COHORT_REVENUE_STREAM_SQL = """
WITH bills AS (SELECT DISTINCT billing_id, tracking_id, billed_at, amount FROM billings)
SELECT CAST(isoyear(CAST(s.joined_at AS DATE)) * 100 + week(CAST(s.joined_at AS DATE)) AS INTEGER) AS joined_week,
       s.country,
       CAST(isoyear(CAST(b.billed_at AS DATE)) * 100 + week(CAST(b.billed_at AS DATE)) AS INTEGER) AS billed_week,
       sum(b.amount) AS revenue, count(DISTINCT b.billing_id) AS bills
FROM bills b JOIN signups s ON s.tracking_id = b.tracking_id
GROUP BY ALL"""

BEGINNING = "DATE '1900-01-01'"


def _ledger_run_sql(unit: str, horizon: int, near: int, recency: int, per_year: int) -> str:
    """Lifetime values of one periodicity from what the ledger held at the end of the cut-off day."""
    known = (f"(SELECT * FROM signups WHERE joined_at < {CUTOFF} + INTERVAL 1 DAY)",
             f"(SELECT * FROM billings WHERE received_at < {CUTOFF} + INTERVAL 1 DAY)")
    periods = ", ".join(f"amounts[{p}] AS {unit}{p:02d}" for p in range(1, horizon + 1))
    ledger = f"ledger AS (SELECT * EXCLUDE (amounts), {periods} FROM ({_ledger_sql(unit, horizon, *known)}))"
    return _with(ledger, _training_ctes("ledger", unit, horizon, near, recency, per_year), _model_tail("chain", horizon),
                 _scoring_ctes("ledger", unit, horizon)) + f"\nSELECT tracking_id, '{unit}' AS periodicity, first_amount, ltv, lifetime FROM job"


LEDGER_LTV_RUN_SQL = (f"SELECT * FROM ({_ledger_run_sql('week', 52, 26, 4, 52)}) UNION ALL "
                      f"SELECT * FROM ({_ledger_run_sql('month', 12, 6, 1, 12)})")


def _outlook_sql(training: str, table: str, unit: str, horizon: int) -> str:
    day = ("s.joined_date + CAST(7 * (f.period - 1) AS INTEGER)" if unit == "week"
           else "date_trunc('month', s.joined_date) + to_months(CAST(f.period - 1 AS INTEGER))")
    return _with(training, _model_tail("chain", horizon), _scoring_ctes(table, unit, horizon, BEGINNING)) + f""",
due AS (SELECT s.country, s.tracking_id, f.amount, {day} AS day FROM fc f JOIN scored s USING (tracking_id))
SELECT '{unit}' AS periodicity, country, CAST(year(day) * 100 + month(day) AS INTEGER) AS billing_month,
       count(DISTINCT tracking_id) AS subscriptions, sum(amount) AS revenue
FROM due WHERE day >= DATE '2022-01-01' GROUP BY ALL"""


REVENUE_OUTLOOK_SQL = (f"SELECT * FROM ({_outlook_sql(WEEKLY_TRAINING, 'weekly_subs', 'week', 52)}) UNION ALL "
                       f"SELECT * FROM ({_outlook_sql(MONTHLY_TRAINING, 'monthly_subs', 'month', 12)})")

_FIRST_PAYMENTS = """
paid AS (
  SELECT s.tracking_id, CAST(s.joined_at AS DATE) AS joined_date, s.region, s.country, s.network_operator, s.advertiser,
         sum(coalesce(b.amount, 0.0)) AS week01
  FROM signups s JOIN (SELECT DISTINCT billing_id, tracking_id, billed_at, amount FROM billings) b USING (tracking_id)
  WHERE s.periodicity = 'week' AND date_trunc('week', s.joined_at) = date_trunc('week', b.billed_at) GROUP BY ALL
)"""

CAMPAIGN_VALUE_STREAM_SQL = _with(
    WEEKLY_TRAINING, _model_tail("chain"), _FIRST_PAYMENTS,
    _scoring_ctes("paid", "week", 52, BEGINNING).replace(f"AND {CUTOFF}", "AND DATE '9999-12-31'")) + """
SELECT country, network_operator, advertiser, count(*) AS subscriptions, sum(first_amount) AS first_revenue, sum(ltv) AS ltv
FROM pred GROUP BY country, network_operator, advertiser"""

CAMPAIGN_PAYBACK_SQL = WEEKLY_REPORTS + _CASCADE + """,
earned AS (
  SELECT joined_week, country, network_operator, advertiser, g.p, sum(forecast[g.p]) AS revenue
  FROM complete, (SELECT unnest(range(1, 53)) AS p) g GROUP BY ALL
),
running AS (
  SELECT * EXCLUDE (revenue), sum(revenue) OVER (PARTITION BY joined_week, country, network_operator, advertiser ORDER BY p) AS revenue
  FROM earned
),
campaign AS (
  SELECT joined_week, country, network_operator, advertiser, volume, coalesce(amount * payout / NULLIF(volume, 0), 0.0) AS max_cost
  FROM roll WHERE level = 'advertiser'
)
SELECT c.*, CAST(min(r.p) FILTER (WHERE r.revenue / c.volume >= c.max_cost - 1e-9 * abs(c.max_cost)) AS INTEGER) AS payback_week
FROM campaign c JOIN running r USING (joined_week, country, network_operator, advertiser) GROUP BY ALL"""

PUBLISH_RETENTION_SQL = """
WITH versions AS (SELECT load_id, max(loaded_at) AS published_at FROM curve_loads GROUP BY load_id),
leases AS (SELECT load_id, bool_or(held_until IS NULL) AS endless, max(held_until) AS held_until FROM version_leases GROUP BY load_id)
SELECT v.load_id, v.published_at,
       greatest((SELECT min(published_at) FROM versions n WHERE n.published_at > v.published_at), l.held_until) AS free_since
FROM versions v LEFT JOIN leases l USING (load_id)
WHERE v.published_at < (SELECT max(loaded_at) FROM curve_loads) AND NOT coalesce(l.endless, false)
  AND coalesce(l.held_until <= (SELECT max(loaded_at) FROM curve_loads), true)"""

PUBLISH_BY_JOIN_WEEK_SQL = f"""
WITH points AS (SELECT DISTINCT {_CURVE_KEY}, rates, lifetime, loaded_at, load_id FROM curve_loads),
compared AS (
  SELECT load_id, joined_week, row_number() OVER w = 1 AS first, lag(rates) OVER w = rates AND lag(lifetime) OVER w = lifetime AS same
  FROM points WINDOW w AS (PARTITION BY {_CURVE_KEY} ORDER BY loaded_at, load_id)
)
SELECT load_id, joined_week, count(*) FILTER (WHERE first) AS added, count(*) FILTER (WHERE NOT first AND NOT same) AS changed,
       count(*) FILTER (WHERE NOT first AND same) AS unchanged
FROM compared GROUP BY load_id, joined_week"""
