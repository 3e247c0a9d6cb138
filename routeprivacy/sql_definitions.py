"""Plain SQL statements of what the runs in :mod:`routeprivacy.runs` compute.

They are written for DuckDB over the four tables registered as views under
their own names (``taxi_visits``, ``districts``, ``location_reports``,
``campaigns``), one statement per run, with the runs' default parameters.
They spell each result out in the long form -- row-at-a-time window ``lead``,
per-bit likelihood products, EM as a recursive CTE over the full likelihood
table -- so they are independent of the distributed operators' shortcuts
(pre-aggregated slots, weighted trips, factorised EM) and serve to test them.
"""

from __future__ import annotations

import math

# Shared pieces ------------------------------------------------------------------

INT_TEXT = r"'^\s*([+-]?[0-9]+)\s*$'"


def _int(col: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, {INT_TEXT}, 1), '') AS INTEGER)"


def _malformed(col: str) -> str:
    return f"({col} IS NOT NULL AND NOT regexp_matches({col}, '^\\s*$') AND {_int(col)} IS NULL)"


TYPED_VISITS = f"""
SELECT T_Link_ID, {_int('Day')} AS Day, {_int('Time')} AS Time, Weather, Dest, CntOn, CntOff, CntEmp, _c8, logged_at
FROM taxi_visits
WHERE NOT ({_malformed('Day')} OR {_malformed('Time')})
"""

VISIT_QUARANTINE = f"""
SELECT T_Link_ID, Day, Time, Dest, logged_at,
       CASE WHEN {_malformed('Day')} THEN 'bad_day' ELSE 'bad_time' END AS reason
FROM taxi_visits
WHERE {_malformed('Day')} OR {_malformed('Time')}
"""


def _domain(size: int | str) -> str:
    """The first D districts; ``size`` is a number or a scalar SQL expression."""
    bound = int(size) if isinstance(size, int) else size
    return f"""
dom AS (SELECT position, code FROM districts WHERE position < {bound}),
width AS (SELECT count(*) AS d FROM dom)"""


def _one_hot(pos: str) -> str:
    return f"(repeat('0', {pos}) || '1' || repeat('0', (SELECT d FROM width) - {pos} - 1))"


def _trips(size: int, visits: str = "typed") -> str:
    return f"""
kept AS (SELECT * FROM {visits} WHERE Dest IN (SELECT code FROM dom)),
linked AS (
  SELECT T_Link_ID, Day, Time, Dest AS start,
         lead(Dest) OVER (PARTITION BY T_Link_ID ORDER BY Day ASC NULLS FIRST, Time ASC NULLS FIRST, Dest) AS "end"
  FROM kept),
trips AS (
  SELECT * FROM linked
  WHERE T_Link_ID IS NOT NULL AND Day IS NOT NULL AND Time IS NOT NULL AND "end" IS NOT NULL)"""


def _study(size: int) -> str:
    return f"WITH typed AS ({TYPED_VISITS}),{_domain(size)},{_trips(size)}"


def _encoded() -> str:
    return f"""
encoded AS (
  SELECT t.*, {_one_hot('ds.position')} AS origin_start, {_one_hot('de.position')} AS origin_end
  FROM trips t JOIN dom ds ON t.start = ds.code JOIN dom de ON t."end" = de.code)"""


def _draw(seed: int, key: str, side: str, k: str) -> str:
    text = f"'{int(seed)}|' || {key} || '|{side}|' || CAST({k} AS VARCHAR)"
    return f"(CAST(('0x' || substr(md5({text}), 1, 8)) AS UBIGINT) / 4294967296.0)"


def _noise(pos: str, key: str, side: str, seed: int, p: float, q: float) -> str:
    return (
        f"array_to_string(list_transform(range((SELECT d FROM width)), lambda k: "
        f"CASE WHEN {_draw(seed, key, side, 'k')} < CASE WHEN k = {pos} THEN {p!r} ELSE {q!r} END "
        f"THEN '1' ELSE '0' END), '')"
    )


def _noisy(seed: int, p: float, q: float) -> str:
    key = (
        "(t.T_Link_ID || '-' || CAST(t.Day AS VARCHAR) || '-' || CAST(t.Time AS VARCHAR) "
        "|| '-' || t.start || '-' || t.\"end\")"
    )
    return f"""
noisy AS (
  SELECT t.T_Link_ID, t.Day, t.Time, t.start, t."end",
         {_noise('ds.position', key, 's', seed, p, q)} AS noise_start,
         {_noise('de.position', key, 'e', seed, p, q)} AS noise_end,
         ds.position AS ps, de.position AS pe
  FROM trips t JOIN dom ds ON t.start = ds.code JOIN dom de ON t."end" = de.code)"""


VALID_REPORTS = """
dedup AS (SELECT DISTINCT ON (report_id) * FROM location_reports ORDER BY report_id),
classified AS (
  SELECT r.*, c.domain_size,
    CASE WHEN c.campaign_id IS NULL THEN 'unknown_campaign'
         WHEN r.noise_start IS NULL OR r.noise_end IS NULL THEN 'missing_report'
         WHEN length(r.noise_start) <> c.domain_size OR length(r.noise_end) <> c.domain_size THEN 'wrong_width'
         WHEN NOT regexp_full_match(r.noise_start, '[01]*') OR NOT regexp_full_match(r.noise_end, '[01]*')
           THEN 'bad_character'
    END AS reason
  FROM dedup r LEFT JOIN campaigns c ON r.campaign_id = c.campaign_id),
valid AS (
  SELECT report_id, campaign_id, T_Link_ID, Day, Time, noise_start, noise_end, app_version, received_at
  FROM classified WHERE reason IS NULL)"""

FLIP = "COALESCE(flip_prob, exp(-epsilon))"


def _campaign_noise(campaign_id: int) -> str:
    return f"""
settings AS (
  SELECT domain_size AS d, keep_prob AS p, {FLIP} AS q, threshold, max_iterations
  FROM campaigns WHERE campaign_id = {int(campaign_id)})"""


def _params(d: str, p: str, q: str) -> str:
    return f"params AS (SELECT CAST({d} AS BIGINT) AS d, CAST({p} AS DOUBLE) AS p, CAST({q} AS DOUBLE) AS q)"


def _pair_likelihood(histogram: str, d: str, p: str, q: str) -> str:
    """Histogram rows joined to every route with the pair likelihood (long form)."""
    return f"""
{_params(d, p, q)},
pos AS (SELECT unnest(range(d)) AS i FROM params),
grid AS (
  SELECT a.i, b.i AS j,
         repeat('0', CAST(a.i AS INTEGER)) || '1' || repeat('0', CAST(s.d - a.i - 1 AS INTEGER)) AS origin_start,
         repeat('0', CAST(b.i AS INTEGER)) || '1' || repeat('0', CAST(s.d - b.i - 1 AS INTEGER)) AS origin_end
  FROM pos a, pos b, params s),
hist AS ({histogram}),
total AS (SELECT sum("count") AS n FROM hist),
pair_lik AS (
  SELECT h.noise_start, h.noise_end, h."count", g.origin_start, g.origin_end,
         {_likelihood_sql('h.noise_start', 'g.i')} * {_likelihood_sql('h.noise_end', 'g.j')} AS prob
  FROM hist h, grid g, params s)"""


def _likelihood_sql(bits: str, pos: str) -> str:
    """Product over the bits of ``bits`` of the per-bit probabilities given true position ``pos``."""
    return (
        f"list_reduce(list_transform(range(s.d), lambda k: CASE WHEN k = {pos} "
        f"THEN CASE WHEN substr({bits}, CAST(k + 1 AS INTEGER), 1) = '1' THEN s.p ELSE 1 - s.p END "
        f"ELSE CASE WHEN substr({bits}, CAST(k + 1 AS INTEGER), 1) = '1' THEN s.q ELSE 1 - s.q END END), "
        f"lambda a, b: a * b)"
    )


def _em_iterations(d: str, threshold: str, cap: str, stop: str, support: str | None = None) -> str:
    """``em`` rows per iteration over ``pair_lik``, ``total`` and ``grid`` (see :func:`_pair_likelihood`)."""
    if stop == "converged":
        go_on = f"(e.delta IS NULL OR e.delta >= {threshold})"
    elif stop == "first_large_change":
        go_on = f"(e.delta IS NULL OR e.delta < {threshold})"
    else:
        go_on = "TRUE"
    cand = "grid" if support is None else f"(SELECT g.* FROM grid g JOIN ({support}) s USING (origin_start, origin_end))"
    return f"""
em AS (
  SELECT 0 AS it, origin_start, origin_end, 1.0 / ({d} * {d}) AS theta, CAST(NULL AS DOUBLE) AS delta FROM {cand}
  UNION ALL
  SELECT it, origin_start, origin_end, theta, max(abs(theta - old)) OVER () AS delta FROM (
    SELECT it, origin_start, origin_end, old, sum("count" * w / den) / (SELECT n FROM total) AS theta FROM (
      SELECT e.it + 1 AS it, e.origin_start, e.origin_end, e.theta AS old, l."count",
             e.theta * l.prob AS w,
             sum(e.theta * l.prob) OVER (PARTITION BY l.noise_start, l.noise_end) AS den
      FROM em e JOIN pair_lik l USING (origin_start, origin_end)
      WHERE e.it < {cap} AND {go_on})
    GROUP BY it, origin_start, origin_end, old)),
last_it AS (SELECT max(it) AS it FROM em),
final AS (SELECT origin_start, origin_end, theta FROM em WHERE it = (SELECT it FROM last_it))"""


def _normalised(src: str = "final") -> str:
    return f"SELECT origin_start, origin_end, theta / sum(theta) OVER () AS theta FROM {src}"


# Statements ---------------------------------------------------------------------


def visit_ingest() -> str:
    return TYPED_VISITS


def visit_quarantine() -> str:
    return VISIT_QUARANTINE


def location_domain(size: int) -> str:
    return f"WITH {_domain(size)} SELECT CAST(position AS INTEGER) AS position, code, {_one_hot('position')} AS one_hot FROM dom"


def route_grid(size: int) -> str:
    return (
        f"WITH {_domain(size)} SELECT {_one_hot('a.position')} AS origin_start, {_one_hot('b.position')} AS origin_end "
        f"FROM dom a, dom b"
    )


def domain_visits(size: int) -> str:
    return (
        f"WITH typed AS ({TYPED_VISITS}),{_domain(size)} "
        f"SELECT T_Link_ID, Day, Time, Dest AS start FROM typed WHERE Dest IN (SELECT code FROM dom)"
    )


def domain_coverage(size: int) -> str:
    return (
        f"WITH typed AS ({TYPED_VISITS}),{_domain(size)} "
        f"SELECT t.Dest AS dest, count(*) AS visits, (d.code IS NOT NULL) AS in_domain, "
        f"CAST(d.position AS INTEGER) AS position "
        f"FROM typed t LEFT JOIN dom d ON t.Dest = d.code GROUP BY t.Dest, d.code, d.position"
    )


def trip_extraction(size: int) -> str:
    return f'{_study(size)} SELECT T_Link_ID, Day, Time, start, "end" FROM trips'


def one_hot_trips(size: int) -> str:
    return f'{_study(size)},{_encoded()} SELECT T_Link_ID, Day, Time, start, "end", origin_start, origin_end FROM encoded'


def route_counts(size: int) -> str:
    return f"{_study(size)},{_encoded()} SELECT origin_start, origin_end, count(*) AS count FROM encoded GROUP BY 1, 2"


def true_route_distribution(size: int) -> str:
    return (
        f"{_study(size)},{_encoded()} SELECT origin_start, origin_end, "
        f"count(*) / (SELECT count(*) FROM encoded) AS prob FROM encoded GROUP BY 1, 2"
    )


def conditional_route_distribution(size: int) -> str:
    return (
        f"{_study(size)},{_encoded()} SELECT origin_start, origin_end, "
        f"count(*) / sum(count(*)) OVER (PARTITION BY origin_start) AS prob FROM encoded GROUP BY 1, 2"
    )


def route_distribution_by_day(size: int) -> str:
    return (
        f"{_study(size)},{_encoded()} SELECT Day, origin_start, origin_end, "
        f"count(*) / sum(count(*)) OVER (PARTITION BY Day) AS prob FROM encoded GROUP BY 1, 2, 3"
    )


def route_ids(size: int) -> str:
    return (
        f"SELECT *, CAST(row_number() OVER (ORDER BY origin_start, origin_end) AS INTEGER) AS id "
        f"FROM ({true_route_distribution(size)})"
    )


def entity_trip_counts(size: int) -> str:
    return (
        f'{_study(size)} SELECT T_Link_ID, count(*) AS trips, count(DISTINCT (start, "end")) AS routes '
        f"FROM trips GROUP BY T_Link_ID"
    )


def late_visit_impact(size: int, cutoff: str) -> str:
    early = f"WITH typed AS ({TYPED_VISITS}),early_typed AS (SELECT * FROM typed WHERE logged_at <= TIMESTAMPTZ '{cutoff}'),{_domain(size)},{_trips(size, 'early_typed')}"
    cols = 'T_Link_ID, Day, Time, start, "end"'
    return f"""
WITH e AS (SELECT {cols}, count(*) AS n FROM ({early} SELECT * FROM trips) GROUP BY ALL),
     f AS (SELECT {cols}, count(*) AS n FROM ({trip_extraction(size)}) GROUP BY ALL)
SELECT COALESCE(e.T_Link_ID, f.T_Link_ID) AS T_Link_ID, COALESCE(e.Day, f.Day) AS Day,
       COALESCE(e.Time, f.Time) AS Time, COALESCE(e.start, f.start) AS start, COALESCE(e."end", f."end") AS "end",
       COALESCE(e.n, 0) AS early_count, COALESCE(f.n, 0) AS final_count
FROM e FULL JOIN f ON e.T_Link_ID = f.T_Link_ID AND e.Day = f.Day AND e.Time = f.Time
                  AND e.start = f.start AND e."end" = f."end"
WHERE COALESCE(e.n, 0) <> COALESCE(f.n, 0)"""


def trip_privatisation(size: int, seed: int = 42, p: float = 0.5, q: float = math.exp(-1.0)) -> str:
    return (
        f'{_study(size)},{_noisy(seed, p, q)} SELECT T_Link_ID, Day, Time, start, "end", noise_start, noise_end '
        f"FROM noisy"
    )


def noisy_trips_without_truth(size: int, seed: int = 42, p: float = 0.5, q: float = math.exp(-1.0)) -> str:
    return f"{_study(size)},{_noisy(seed, p, q)} SELECT T_Link_ID, Day, Time, noise_start, noise_end FROM noisy"


def randomiser_calibration(size: int, seed: int = 42, p: float = 0.5, q: float = math.exp(-1.0)) -> str:
    return f"""{_study(size)},{_noisy(seed, p, q)},
bits AS (
  SELECT CASE WHEN k = ps THEN 'true' ELSE 'other' END AS kind, substr(noise_start, k + 1, 1) AS b
  FROM noisy, range((SELECT d FROM width)) r(k)
  UNION ALL
  SELECT CASE WHEN k = pe THEN 'true' ELSE 'other' END, substr(noise_end, k + 1, 1)
  FROM noisy, range((SELECT d FROM width)) r(k))
SELECT kind, count(*) AS bits, count(*) FILTER (WHERE b = '1') AS ones,
       count(*) FILTER (WHERE b = '1') / count(*) AS rate
FROM bits GROUP BY kind"""


def likelihood_table(size: int, seed: int = 42, p: float = 0.5, q: float = math.exp(-1.0)) -> str:
    d = "(SELECT d FROM width)"
    hist = "SELECT noise_start, noise_end, count(*) AS \"count\" FROM noisy GROUP BY 1, 2"
    return f"""{_study(size)},{_noisy(seed, p, q)},{_pair_likelihood(hist, d, repr(p), repr(q))}
SELECT noise_start, origin_start, noise_end, origin_end, prob FROM pair_lik"""


def _trip_em(size: int, full: bool, seed: int = 42, p: float = 0.5, q: float = math.exp(-1.0)) -> str:
    d = "(SELECT d FROM width)"
    hist = "SELECT noise_start, noise_end, count(*) AS \"count\" FROM noisy GROUP BY 1, 2"
    truth = "SELECT origin_start, origin_end, count(*) / (SELECT count(*) FROM encoded) AS prob FROM encoded GROUP BY 1, 2"
    join = "FULL JOIN" if full else "LEFT JOIN"
    study = _study(size).replace("WITH ", "WITH RECURSIVE ", 1)
    return f"""{study},{_encoded()},{_noisy(seed, p, q)},{_pair_likelihood(hist, d, repr(p), repr(q))},
{_em_iterations(d, '0.001', '100', 'converged')},
est AS ({_normalised()}),
truth AS ({truth})
SELECT COALESCE(t.origin_start, e.origin_start) AS origin_start, COALESCE(t.origin_end, e.origin_end) AS origin_end,
       COALESCE(t.prob, 0.0) AS origin_prob, COALESCE(e.theta, 0.0) AS noise_prob
FROM truth t {join} est e ON t.origin_start = e.origin_start AND t.origin_end = e.origin_end"""


def route_estimation_vs_truth(size: int) -> str:
    return _trip_em(size, full=False)


def estimate_vs_truth_full(size: int) -> str:
    return _trip_em(size, full=True)


def estimate_error(size: int, k: int = 3) -> str:
    return f"""
WITH c AS ({estimate_vs_truth_full(size)}),
r AS (SELECT *, row_number() OVER (ORDER BY origin_prob DESC, origin_start, origin_end) AS tr,
                row_number() OVER (ORDER BY noise_prob DESC, origin_start, origin_end) AS er FROM c)
SELECT sum(abs(noise_prob - origin_prob)) / 2 AS total_variation, max(abs(noise_prob - origin_prob)) AS max_abs_error,
       CAST(count(*) FILTER (WHERE tr <= {int(k)} AND er <= {int(k)}) AS INTEGER) AS top_k_overlap FROM r"""


def route_rank_comparison(size: int) -> str:
    return f"""
WITH c AS ({estimate_vs_truth_full(size)})
SELECT origin_start, origin_end,
       CAST(row_number() OVER (ORDER BY origin_prob DESC, origin_start, origin_end) AS INTEGER) AS truth_rank,
       CAST(row_number() OVER (ORDER BY noise_prob DESC, origin_start, origin_end) AS INTEGER) AS estimate_rank
FROM c"""


def report_ingest() -> str:
    return f"WITH {VALID_REPORTS} SELECT * FROM valid"


def report_quarantine() -> str:
    return (
        f"WITH {VALID_REPORTS} SELECT report_id, campaign_id, noise_start, noise_end, reason "
        f"FROM classified WHERE reason IS NOT NULL"
    )


def report_summary() -> str:
    return f"""
WITH {VALID_REPORTS},
w AS (SELECT campaign_id, length(noise_start) AS w FROM location_reports WHERE noise_start IS NOT NULL
      UNION ALL SELECT campaign_id, length(noise_end) FROM location_reports WHERE noise_end IS NOT NULL),
ws AS (SELECT campaign_id, CAST(min(w) AS INTEGER) AS min_width, CAST(max(w) AS INTEGER) AS max_width FROM w GROUP BY 1),
n AS (SELECT campaign_id, count(*) AS n_reports FROM valid GROUP BY 1)
SELECT c.campaign_id, c.domain_size, COALESCE(n.n_reports, 0) AS n_reports, ws.min_width, ws.max_width,
       COALESCE(ws.min_width = c.domain_size AND ws.max_width = c.domain_size, FALSE) AS width_ok
FROM campaigns c LEFT JOIN n USING (campaign_id) LEFT JOIN ws USING (campaign_id)"""


def report_histogram(campaign_id: int) -> str:
    return (
        f'WITH {VALID_REPORTS} SELECT noise_start, noise_end, count(*) AS "count" FROM valid '
        f"WHERE campaign_id = {int(campaign_id)} GROUP BY 1, 2"
    )


def campaign_report_histogram() -> str:
    return f'WITH {VALID_REPORTS} SELECT campaign_id, noise_start, noise_end, count(*) AS "count" FROM valid GROUP BY 1, 2, 3'


def distinct_reports(campaign_id: int) -> str:
    return f"WITH {VALID_REPORTS} SELECT DISTINCT noise_start, noise_end FROM valid WHERE campaign_id = {int(campaign_id)}"


def report_bit_rates() -> str:
    return f"""
WITH {VALID_REPORTS},
n AS (SELECT campaign_id, count(*) AS reports FROM valid GROUP BY 1),
bits AS (
  SELECT v.campaign_id, 'start' AS side, k AS position, substr(noise_start, k + 1, 1) AS b
  FROM valid v JOIN campaigns c USING (campaign_id), range(c.domain_size) r(k)
  UNION ALL
  SELECT v.campaign_id, 'end', k, substr(noise_end, k + 1, 1)
  FROM valid v JOIN campaigns c USING (campaign_id), range(c.domain_size) r(k))
SELECT campaign_id, side, CAST(position AS INTEGER) AS position, count(*) FILTER (WHERE b = '1') AS ones,
       any_value(n.reports) AS reports, count(*) FILTER (WHERE b = '1') / any_value(n.reports) AS rate
FROM bits JOIN n USING (campaign_id) GROUP BY campaign_id, side, position"""


def report_ones_check() -> str:
    return f"""
WITH {VALID_REPORTS},
per AS (
  SELECT campaign_id, 2 * count(*) AS strings,
         sum(length(noise_start) - length(replace(noise_start, '1', ''))
           + length(noise_end) - length(replace(noise_end, '1', ''))) AS ones
  FROM valid GROUP BY 1),
s AS (SELECT campaign_id, keep_prob AS p, {FLIP} AS q, domain_size AS d FROM campaigns)
SELECT campaign_id, strings, ones / strings AS mean_ones, p + (d - 1) * q AS expected,
       abs(ones / strings - (p + (d - 1) * q)) <= 4 * sqrt((p * (1 - p) + (d - 1) * q * (1 - q)) / strings) AS consistent
FROM per JOIN s USING (campaign_id)"""


def late_reports() -> str:
    return f"""
WITH {VALID_REPORTS},
c AS (SELECT campaign_id, ends_at FROM campaigns WHERE ends_at IS NOT NULL),
a AS (
  SELECT v.campaign_id,
         count(*) FILTER (WHERE v.received_at <= c.ends_at) AS on_time,
         count(*) FILTER (WHERE v.received_at > c.ends_at) AS late,
         max(CASE WHEN v.received_at > c.ends_at
             THEN (epoch_us(v.received_at) - epoch_us(c.ends_at)) / 3600000000.0 END) AS max_late_hours
  FROM valid v JOIN c USING (campaign_id) GROUP BY 1)
SELECT c.campaign_id, COALESCE(a.on_time, 0) AS on_time, COALESCE(a.late, 0) AS late, a.max_late_hours
FROM c LEFT JOIN a USING (campaign_id)"""


def campaign_checks() -> str:
    return f"""
WITH n AS (SELECT count(*) AS n FROM districts),
c AS (SELECT *, {FLIP} AS q FROM campaigns),
r AS (
  SELECT campaign_id, q,
    CASE WHEN keep_prob IS NULL OR NOT (keep_prob > 0 AND keep_prob < 1) THEN 'p_range'
         WHEN q IS NULL OR NOT (q > 0 AND q < 1) THEN 'q_range'
         WHEN abs(keep_prob - q) < 1e-9 THEN 'p_equals_q'
         WHEN domain_size IS NULL OR domain_size < 1 OR domain_size > (SELECT n FROM n) THEN 'domain_size'
         WHEN threshold IS NULL OR max_iterations IS NULL OR threshold < 0 OR max_iterations < 0 THEN 'limits'
    END AS reason
  FROM c)
SELECT campaign_id, q, reason IS NULL AS valid, reason FROM r"""


def campaign_privacy_loss() -> str:
    return f"""
WITH c AS (SELECT campaign_id, keep_prob AS p, {FLIP} AS q FROM campaigns),
l AS (SELECT campaign_id, q,
        CASE WHEN p > 0 AND p < 1 AND q > 0 AND q < 1 THEN abs(ln(p * (1 - q) / (q * (1 - p)))) END AS loss FROM c)
SELECT campaign_id, q, loss AS per_endpoint_loss, 2 * loss AS per_trip_loss FROM l"""


def endpoint_likelihood(campaign_id: int) -> str:
    return f"""
WITH {VALID_REPORTS},{_campaign_noise(campaign_id)},
{_params('(SELECT d FROM settings)', '(SELECT p FROM settings)', '(SELECT q FROM settings)')},
strings AS (
  SELECT noise_start AS report FROM valid WHERE campaign_id = {int(campaign_id)}
  UNION SELECT noise_end FROM valid WHERE campaign_id = {int(campaign_id)}),
pos AS (SELECT unnest(range(d)) AS i FROM params)
SELECT report, repeat('0', CAST(i AS INTEGER)) || '1' || repeat('0', CAST(s.d - i - 1 AS INTEGER)) AS origin,
       {_likelihood_sql('report', 'i')} AS prob
FROM strings, pos, params s"""


def _campaign_lik(campaign_id: int) -> str:
    s = "(SELECT {} FROM settings)"
    hist = (
        f'SELECT noise_start, noise_end, count(*) AS "count" FROM valid '
        f"WHERE campaign_id = {int(campaign_id)} GROUP BY 1, 2"
    )
    return f"""WITH RECURSIVE {VALID_REPORTS},{_campaign_noise(campaign_id)},
{_pair_likelihood(hist, s.format('d'), s.format('p'), s.format('q'))}"""


def route_posterior(campaign_id: int) -> str:
    return f"""{_campaign_lik(campaign_id)}
SELECT noise_start, noise_end, origin_start, origin_end,
       prob / sum(prob) OVER (PARTITION BY noise_start, noise_end) AS e_step_result
FROM pair_lik"""


def uniform_prior(campaign_id: int) -> str:
    return f"""
WITH {_campaign_noise(campaign_id)},
pos AS (SELECT range AS i FROM range(CAST((SELECT d FROM settings) AS BIGINT)))
SELECT repeat('0', CAST(a.i AS INTEGER)) || '1' || repeat('0', CAST((SELECT d FROM settings) - a.i - 1 AS INTEGER)) AS origin_start,
       repeat('0', CAST(b.i AS INTEGER)) || '1' || repeat('0', CAST((SELECT d FROM settings) - b.i - 1 AS INTEGER)) AS origin_end,
       1.0 / ((SELECT d FROM settings) * (SELECT d FROM settings)) AS theta
FROM pos a, pos b"""


def _campaign_em(campaign_id: int, stop: str, cap: str | None = None, support: str | None = None) -> str:
    s = "(SELECT {} FROM settings)"
    return f"""{_campaign_lik(campaign_id)},
{_em_iterations(s.format('d'), s.format('threshold'), cap or s.format('max_iterations'), stop, support)}"""


def em_estimate(campaign_id: int) -> str:
    return f"{_campaign_em(campaign_id, 'converged')} {_normalised()}"


def em_first_large_change(campaign_id: int) -> str:
    return f"{_campaign_em(campaign_id, 'first_large_change')} {_normalised()}"


def em_fixed_iterations(campaign_id: int, k: int = 3) -> str:
    return f"{_campaign_em(campaign_id, 'fixed', cap=str(int(k)))} {_normalised()}"


def em_step(campaign_id: int) -> str:
    return f"{_campaign_em(campaign_id, 'fixed', cap='1')} SELECT origin_start, origin_end, theta FROM final"


def em_delta(campaign_id: int) -> str:
    return f"{_campaign_em(campaign_id, 'fixed', cap='1')} SELECT DISTINCT delta AS max_delta FROM em WHERE it = 1"


def em_trace(campaign_id: int) -> str:
    return (
        f"{_campaign_em(campaign_id, 'converged')} "
        f"SELECT DISTINCT CAST(it AS INTEGER) AS iteration, delta AS max_delta FROM em WHERE it > 0"
    )


def top_routes(campaign_id: int, k: int = 10) -> str:
    return f"""{_campaign_em(campaign_id, 'converged')},
est AS ({_normalised()}),
r AS (SELECT *, row_number() OVER (ORDER BY theta DESC, origin_start, origin_end) AS rank FROM est)
SELECT CAST(rank AS INTEGER) AS rank, ds.code AS start_code, de.code AS end_code, theta AS prob
FROM r JOIN districts ds ON ds.position = instr(r.origin_start, '1') - 1
       JOIN districts de ON de.position = instr(r.origin_end, '1') - 1
WHERE rank <= {int(k)}"""


def estimate_with_codes(campaign_id: int) -> str:
    return f"""{_campaign_em(campaign_id, 'converged')},
est AS ({_normalised()})
SELECT ds.code AS start_code, de.code AS end_code, ds.label AS start_label, de.label AS end_label, theta
FROM est JOIN districts ds ON ds.position = instr(est.origin_start, '1') - 1
         JOIN districts de ON de.position = instr(est.origin_end, '1') - 1"""


def em_log_likelihood_trace(campaign_id: int) -> str:
    return f"""{_campaign_em(campaign_id, 'converged')},
per_pair AS (
  SELECT e.it, l.noise_start, l.noise_end, any_value(l."count") AS c, sum(e.theta * l.prob) AS s
  FROM em e JOIN pair_lik l USING (origin_start, origin_end)
  GROUP BY e.it, l.noise_start, l.noise_end)
SELECT CAST(it AS INTEGER) AS iteration, sum(c * ln(s)) AS log_likelihood FROM per_pair GROUP BY it"""


def _campaign_truth(campaign_id: int) -> str:
    size = f"(SELECT domain_size FROM campaigns WHERE campaign_id = {int(campaign_id)})"
    return f"""typed AS ({TYPED_VISITS}),{_domain(size)},{_trips(0)},{_encoded()},
truth AS (
  SELECT origin_start, origin_end, count(*) / (SELECT count(*) FROM encoded) AS prob FROM encoded GROUP BY 1, 2)"""


def em_observed_support(campaign_id: int) -> str:
    s = "(SELECT {} FROM settings)"
    hist = (
        f'SELECT noise_start, noise_end, count(*) AS "count" FROM valid '
        f"WHERE campaign_id = {int(campaign_id)} GROUP BY 1, 2"
    )
    return f"""WITH RECURSIVE {VALID_REPORTS},{_campaign_noise(campaign_id)},{_campaign_truth(campaign_id)},
{_pair_likelihood(hist, s.format('d'), s.format('p'), s.format('q'))},
{_em_iterations(s.format('d'), s.format('threshold'), s.format('max_iterations'), 'converged', 'SELECT origin_start, origin_end FROM truth')}
{_normalised()}"""


def truth_vs_campaign_estimate(campaign_id: int) -> str:
    s = "(SELECT {} FROM settings)"
    hist = (
        f'SELECT noise_start, noise_end, count(*) AS "count" FROM valid '
        f"WHERE campaign_id = {int(campaign_id)} GROUP BY 1, 2"
    )
    return f"""WITH RECURSIVE {VALID_REPORTS},{_campaign_noise(campaign_id)},{_campaign_truth(campaign_id)},
{_pair_likelihood(hist, s.format('d'), s.format('p'), s.format('q'))},
{_em_iterations(s.format('d'), s.format('threshold'), s.format('max_iterations'), 'converged')},
est AS ({_normalised()})
SELECT COALESCE(t.origin_start, e.origin_start) AS origin_start, COALESCE(t.origin_end, e.origin_end) AS origin_end,
       COALESCE(t.prob, 0.0) AS origin_prob, COALESCE(e.theta, 0.0) AS noise_prob,
       abs(COALESCE(e.theta, 0.0) - COALESCE(t.prob, 0.0)) AS abs_error
FROM truth t FULL JOIN est e ON t.origin_start = e.origin_start AND t.origin_end = e.origin_end"""


def top_true_routes_by_day(size: int, k: int = 3) -> str:
    return f"""{_study(size)},{_encoded()},
d AS (SELECT Day, origin_start, origin_end, start, "end",
             count(*) / sum(count(*)) OVER (PARTITION BY Day) AS prob FROM encoded GROUP BY 1, 2, 3, 4, 5),
r AS (SELECT *, row_number() OVER (PARTITION BY Day ORDER BY prob DESC, origin_start, origin_end) AS rank FROM d)
SELECT Day, CAST(rank AS INTEGER) AS rank, start AS start_code, "end" AS end_code, prob FROM r WHERE rank <= {int(k)}"""


def report_coverage() -> str:
    return f"""
WITH {VALID_REPORTS},
h AS (SELECT campaign_id, noise_start, noise_end, count(*) AS n FROM valid GROUP BY 1, 2, 3)
SELECT campaign_id, sum(n) AS reports, count(*) AS distinct_pairs, max(n) / sum(n) AS top_pair_share,
       pow(4.0, any_value(c.domain_size)) AS possible_pairs
FROM h JOIN campaigns c USING (campaign_id) GROUP BY campaign_id"""
