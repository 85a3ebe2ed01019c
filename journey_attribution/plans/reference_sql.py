"""Reference SQL for DuckDB, written independently of the Spark code.

Each constant computes one job's result over the raw tables registered as
views named ``web_events``, ``user_mapping``, ``channel_costs`` and
``planned_spend``, with the shop's settings.  The tests compare every job
with its SQL.  Shared steps are spelled once below and pasted into the
statements as common table expressions.
"""

from __future__ import annotations


def _utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def _customer(user_id: str = "user_id", cookie: str = "domain_userid") -> str:
    return f"CASE WHEN {user_id} IS NOT NULL AND {user_id} <> '' THEN 'u' || {user_id} ELSE 'f' || {cookie} END"


def _channel(m: str = "mkt_medium", s: str = "mkt_source", c: str = "mkt_campaign") -> str:
    lm, ls, lc = f"lower({m})", f"lower({s})", f"lower({c})"
    search = f"{lm} IN ('cpc', 'ppc')"
    display = f"{lm} IN ('display', 'cpm', 'banner')"
    social = f"{lm} = 'social'"
    retarget = (f"(contains({lc}, 'retargeting') OR contains({lc}, 're-targeting') "
                f"OR contains({lc}, 'remarketing') OR contains({lc}, 're-marketing'))")
    return f"""CASE
      WHEN {search} AND contains({lc}, 'brand') THEN 'Paid_Search_Brand'
      WHEN {search} AND contains({lc}, 'generic') THEN 'Paid_Search_Generic'
      WHEN {search} AND {c} IS NOT NULL THEN 'Paid_Search_Other'
      WHEN {lm} = 'organic' THEN 'Organic_Search'
      WHEN {display} AND contains({lc}, 'prospect') THEN 'Display_Prospecting'
      WHEN {display} AND {retarget} THEN 'Display_Retargeting'
      WHEN {display} AND {c} IS NOT NULL THEN 'Display_Other'
      WHEN contains({lc}, 'video') OR contains({lc}, 'youtube') OR contains({ls}, 'video') OR contains({ls}, 'youtube') THEN 'Video'
      WHEN {social} AND contains({lc}, 'prospect') THEN 'Paid_Social_Prospecting'
      WHEN {social} AND {retarget} THEN 'Paid_Social_Retargeting'
      WHEN {social} AND {c} IS NOT NULL THEN 'Paid_Social_Other'
      WHEN {s} = '(direct)' THEN 'Direct'
      WHEN {lm} = 'referral' THEN 'Referral'
      WHEN {lm} = 'email' THEN 'Email'
      WHEN {lm} IN ('cpc', 'ppc', 'cpv', 'cpa', 'affiliates') THEN 'Other_Advertising'
      ELSE 'Unmatched_Channel' END"""


CHANNEL_CASE_SQL = _channel()


def _views_cte(first_day: str = "2017-06-02", first_view_only: bool = True, source: str = "web_events") -> str:
    keep = ("QUALIFY rank() OVER (PARTITION BY domain_userid, domain_sessionid ORDER BY derived_tstamp) = 1"
            if first_view_only else "AND mkt_medium IS NOT NULL AND mkt_medium <> ''")
    return f"""touch_views AS (
    SELECT * FROM {source}
    WHERE event = 'page_view' AND page_urlhost IN ('www.shop.example', 'shop.example')
      AND {_utc_date('derived_tstamp')} BETWEEN DATE '{first_day}' AND DATE '2017-08-01'
    {keep}
)"""


def _sessions_cte(customer: str | None = None) -> str:
    return f"""sessions AS (
    SELECT {customer or _customer()} AS customerId, derived_tstamp AS visitStartTimestamp,
           {CHANNEL_CASE_SQL} AS channel,
           refr_urlpath AS referralPath, mkt_campaign AS campaign, mkt_source AS source, mkt_medium AS medium
    FROM touch_views
)"""


def _conversions_cte(condition: str = "tr_total > 0", value: str = "tr_total", source: str = "web_events") -> str:
    return f"""conversions AS (
    SELECT {_customer()} AS customerId, derived_tstamp AS conversionTimestamp, CAST({value} AS DOUBLE) AS revenue
    FROM {source}
    WHERE {condition} AND {_utc_date('derived_tstamp')} BETWEEN DATE '2017-07-03' AND DATE '2017-08-01'
)"""


SESSIONS_CTE = _views_cte() + ",\n" + _sessions_cte()
CONVERSIONS_CTE = _conversions_cte()


def _day_gap(touch: str, anchor: str) -> str:
    return f"datediff('day', {_utc_date(touch)}, {_utc_date(anchor)})"


# Conversion paths: each distinct conversion with its matching touches,
# repeated once per identical conversion, ordered by time then channel.
def _conversion_paths_cte(match: str | None = None, days: int = 30) -> str:
    match = match or f"{_day_gap('s.visitStartTimestamp', 'k.conversionTimestamp')} BETWEEN 0 AND {days}"
    return f"""conv_keys AS (
    SELECT customerId, conversionTimestamp, revenue, count(*) AS n FROM conversions GROUP BY ALL
),
conv_touches AS (
    SELECT k.customerId, k.conversionTimestamp, k.revenue, s.visitStartTimestamp, s.channel
    FROM conv_keys k
    JOIN sessions s ON s.customerId = k.customerId AND {match}
    CROSS JOIN LATERAL (SELECT unnest(range(k.n))) AS copies(j)
),
conv_ordered AS (
    SELECT *, lag(channel) OVER (PARTITION BY customerId, conversionTimestamp, revenue
                                 ORDER BY visitStartTimestamp, channel) AS prev
    FROM conv_touches
),
conv_paths AS (
    SELECT k.customerId, k.conversionTimestamp, k.revenue,
           coalesce(string_agg(o.channel, ' > ' ORDER BY o.visitStartTimestamp, o.channel), '') AS path,
           coalesce(string_agg(o.channel, ' > ' ORDER BY o.visitStartTimestamp, o.channel)
                    FILTER (WHERE o.prev IS DISTINCT FROM o.channel), '') AS transformedPath
    FROM conv_keys k
    LEFT JOIN conv_ordered o ON o.customerId = k.customerId AND o.conversionTimestamp = k.conversionTimestamp
                             AND o.revenue = k.revenue
    GROUP BY k.customerId, k.conversionTimestamp, k.revenue
)"""


CONVERSION_PATHS_CTE = _conversion_paths_cte()

def _non_conversion_paths_cte(days: int = 30) -> str:
    return f"""nc_anchor AS (
    SELECT customerId, max(visitStartTimestamp) AS anchor FROM sessions s
    WHERE NOT EXISTS (SELECT 1 FROM conversions c WHERE c.customerId = s.customerId)
    GROUP BY customerId
),
nc_ordered AS (
    SELECT a.customerId, s.visitStartTimestamp, s.channel,
           lag(s.channel) OVER (PARTITION BY a.customerId ORDER BY s.visitStartTimestamp, s.channel) AS prev
    FROM nc_anchor a JOIN sessions s ON s.customerId = a.customerId
     AND {_day_gap('s.visitStartTimestamp', 'a.anchor')} BETWEEN 0 AND {days}
),
nc_paths AS (
    SELECT a.customerId,
           coalesce(string_agg(o.channel, ' > ' ORDER BY o.visitStartTimestamp, o.channel), '') AS path,
           coalesce(string_agg(o.channel, ' > ' ORDER BY o.visitStartTimestamp, o.channel)
                    FILTER (WHERE o.prev IS DISTINCT FROM o.channel), '') AS transformedPath
    FROM nc_anchor a LEFT JOIN nc_ordered o ON o.customerId = a.customerId
    GROUP BY a.customerId
)"""


NON_CONVERSION_PATHS_CTE = _non_conversion_paths_cte()

SUMMARY_CTE = """summary AS (
    SELECT coalesce(c.transformedPath, n.transformedPath) AS transformedPath,
           CAST(coalesce(c.conversions, 0) AS BIGINT) AS conversions,
           CAST(coalesce(n.nonConversions, 0) AS BIGINT) AS nonConversions,
           c.revenue
    FROM (SELECT transformedPath, count(*) AS conversions, sum(revenue) AS revenue FROM conv_paths GROUP BY 1) c
    FULL OUTER JOIN (SELECT transformedPath, count(*) AS nonConversions FROM nc_paths GROUP BY 1) n
      ON c.transformedPath = n.transformedPath
)"""

ALL_TABLES_CTE = ",\n".join([SESSIONS_CTE, CONVERSIONS_CTE, CONVERSION_PATHS_CTE, NON_CONVERSION_PATHS_CTE, SUMMARY_CTE])

SESSIONS_BY_CUSTOMER_ID_SQL = f"WITH {SESSIONS_CTE}\nSELECT * FROM sessions"

CONVERSIONS_BY_CUSTOMER_ID_SQL = f"WITH {CONVERSIONS_CTE}\nSELECT * FROM conversions"

PATHS_TO_CONVERSION_SQL = f"WITH {SESSIONS_CTE},\n{CONVERSIONS_CTE},\n{CONVERSION_PATHS_CTE}\nSELECT * FROM conv_paths"

PATHS_TO_NON_CONVERSION_SQL = (f"WITH {SESSIONS_CTE},\n{CONVERSIONS_CTE},\n{NON_CONVERSION_PATHS_CTE}\n"
                               "SELECT customerId, path, transformedPath FROM nc_paths")

PATH_SUMMARY_SQL = f"WITH {ALL_TABLES_CTE}\nSELECT * FROM summary"

CHANNEL_COUNTS_SQL = f"""WITH {SESSIONS_CTE}
SELECT channel, campaign, source, medium, CAST(count(*) AS BIGINT) AS number_of_events
FROM sessions GROUP BY ALL ORDER BY channel, number_of_events DESC"""

CHANNEL_SPEND_SQL = f"""WITH {SESSIONS_CTE}
SELECT DISTINCT channel, CAST(10000.0 AS DOUBLE) AS spend FROM sessions"""

_BASE = f"{SESSIONS_CTE},\n{CONVERSIONS_CTE}"
_ELAPSED_MATCH = ("epoch_us(k.conversionTimestamp) - epoch_us(s.visitStartTimestamp) > -86400000000 "
                  "AND epoch_us(k.conversionTimestamp) - epoch_us(s.visitStartTimestamp) < 31 * 86400000000")

PATHS_TO_CONVERSION_ELAPSED_DAYS_SQL = (f"WITH {_BASE},\n{_conversion_paths_cte(_ELAPSED_MATCH)}\n"
                                        "SELECT * FROM conv_paths")

PATHS_TO_CONVERSION_PAST_TOUCHES_ONLY_SQL = (
    f"WITH {_BASE},\n"
    f"{_conversion_paths_cte(_day_gap('s.visitStartTimestamp', 'k.conversionTimestamp') + ' BETWEEN 0 AND 30 AND s.visitStartTimestamp <= k.conversionTimestamp')}\n"
    "SELECT * FROM conv_paths")

# Every untrimmed conversion path as a list with its entries numbered.
_NUMBERED_TOUCHES = f"""{_BASE},
{CONVERSION_PATHS_CTE},
numbered AS (
    SELECT customerId, conversionTimestamp, revenue, channel, visitStartTimestamp,
           row_number() OVER (PARTITION BY customerId, conversionTimestamp, revenue
                              ORDER BY visitStartTimestamp, channel) AS pos,
           count(*) OVER (PARTITION BY customerId, conversionTimestamp, revenue) AS len
    FROM conv_touches
)"""


def _keyed(select_path: str, extra_cte: str = "") -> str:
    """Per conversion key, a path made from ``numbered`` rows (or '' for none)."""
    return f"""WITH {_NUMBERED_TOUCHES}{extra_cte}
SELECT k.customerId, k.conversionTimestamp, k.revenue, coalesce(t.p, '') AS transformedPath
FROM conv_keys k LEFT JOIN ({select_path}) t
  ON t.customerId = k.customerId AND t.conversionTimestamp = k.conversionTimestamp AND t.revenue = k.revenue"""


_KEY = "customerId, conversionTimestamp, revenue"

PATHS_TO_CONVERSION_TRIMMED_STEPS_SQL = f"""WITH {_BASE},
{CONVERSION_PATHS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY visitStartTimestamp DESC, channel DESC) AS from_end
    FROM conv_touches
),
trimmed AS (
    SELECT {_KEY}, string_agg(channel, ' > ' ORDER BY visitStartTimestamp, channel) AS p
    FROM numbered WHERE from_end <= 4 GROUP BY ALL
)
SELECT c.customerId, c.conversionTimestamp, c.revenue, coalesce(t.p, '') AS path, c.transformedPath
FROM conv_paths c LEFT JOIN trimmed t
  ON t.customerId = c.customerId AND t.conversionTimestamp = c.conversionTimestamp AND t.revenue = c.revenue"""

_PATH_TRIM_SELECT = (f"SELECT {_KEY}, string_agg(channel, ' > ' ORDER BY pos) AS p FROM numbered "
                       "WHERE len <= 3 OR pos > len - 3 GROUP BY ALL")
PATH_TRIM_SQL = _keyed(_PATH_TRIM_SELECT)

_PATH_UNIQUE_SELECT = (f"SELECT {_KEY}, string_agg(channel, ' > ' ORDER BY pos) AS p FROM numbered GROUP BY ALL")
PATH_UNIQUE_SQL = _keyed(_PATH_UNIQUE_SELECT)

_FIRSTS = f"""SELECT {_KEY}, channel, min(pos) AS first_pos, count(*) AS n FROM numbered GROUP BY ALL"""

_PATH_FIRST_SELECT = (f"SELECT {_KEY}, string_agg(channel, ' > ' ORDER BY first_pos) AS p FROM ({_FIRSTS}) GROUP BY ALL")
PATH_FIRST_SQL = _keyed(_PATH_FIRST_SELECT)

_PATH_FREQUENCY_SELECT = (f"SELECT {_KEY}, string_agg(channel || '(' || n || ')', ' > ' ORDER BY first_pos) AS p "
                            f"FROM ({_FIRSTS}) GROUP BY ALL")
PATH_FREQUENCY_SQL = _keyed(_PATH_FREQUENCY_SELECT)

_PATH_REMOVE_IF_NOT_ALL_SELECT = (f"""SELECT {_KEY},
    CASE WHEN bool_and(channel = 'Direct') THEN string_agg(channel, ' > ' ORDER BY pos)
         ELSE string_agg(channel, ' > ' ORDER BY pos) FILTER (WHERE channel <> 'Direct') END AS p
    FROM numbered GROUP BY ALL""")
PATH_REMOVE_IF_NOT_ALL_SQL = _keyed(_PATH_REMOVE_IF_NOT_ALL_SELECT)

_PATH_REMOVE_IF_LAST_AND_NOT_ALL_SELECT = (f"""SELECT n.customerId, n.conversionTimestamp, n.revenue,
    string_agg(n.channel, ' > ' ORDER BY n.pos) FILTER (WHERE m.last_other IS NULL OR n.pos <= m.last_other) AS p
    FROM numbered n JOIN (SELECT {_KEY}, max(pos) FILTER (WHERE channel <> 'Direct') AS last_other
                          FROM numbered GROUP BY ALL) m
      ON m.customerId = n.customerId AND m.conversionTimestamp = n.conversionTimestamp AND m.revenue = n.revenue
    GROUP BY ALL""")
PATH_REMOVE_IF_LAST_AND_NOT_ALL_SQL = _keyed(_PATH_REMOVE_IF_LAST_AND_NOT_ALL_SELECT)

_PATH_CHAIN_SELECT = (f"""SELECT {_KEY}, string_agg(channel, ' > ' ORDER BY pos) AS p FROM (
        SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY pos DESC) AS from_end FROM (
            SELECT *, lag(channel) OVER (PARTITION BY {_KEY} ORDER BY pos) AS prev FROM numbered)
        WHERE prev IS DISTINCT FROM channel)
    WHERE from_end <= 4 GROUP BY ALL""")
PATH_CHAIN_SQL = _keyed(_PATH_CHAIN_SELECT)

RESOLVE_CUSTOMER_ID_SQL = f"SELECT event_id, {_customer()} AS customerId FROM web_events"

CLASSIFY_CHANNELS_SQL = f"""SELECT mkt_medium AS medium, mkt_source AS source, mkt_campaign AS campaign,
       {_channel()} AS channel, CAST(count(*) AS BIGINT) AS events
FROM web_events GROUP BY mkt_medium, mkt_source, mkt_campaign"""

FIRST_PAGE_VIEW_SQL = """SELECT domain_userid, domain_sessionid, min(derived_tstamp) AS first_view_tstamp,
       CAST(count(*) FILTER (WHERE rk = 1) AS BIGINT) AS first_views
FROM (SELECT *, rank() OVER (PARTITION BY domain_userid, domain_sessionid ORDER BY derived_tstamp) AS rk
      FROM web_events WHERE event = 'page_view' AND derived_tstamp IS NOT NULL)
GROUP BY domain_userid, domain_sessionid"""

BUILD_USER_MAPPING_SQL = """SELECT domain_userid, arg_max(user_id, (derived_tstamp, user_id)) AS user_id
FROM web_events
WHERE domain_userid IS NOT NULL AND derived_tstamp IS NOT NULL AND user_id IS NOT NULL AND user_id <> ''
GROUP BY domain_userid"""

_MAPPED_CUSTOMER = ("CASE WHEN v.user_id IS NOT NULL AND v.user_id <> '' THEN 'u' || v.user_id "
                    "WHEN m.domain_userid IS NOT NULL THEN 'u' || m.user_id ELSE 'f' || v.domain_userid END")

SESSIONS_WITH_USER_MAPPING_SQL = f"""WITH {_views_cte()}
SELECT {_MAPPED_CUSTOMER} AS customerId, v.derived_tstamp AS visitStartTimestamp,
       {_channel('v.mkt_medium', 'v.mkt_source', 'v.mkt_campaign')} AS channel,
       v.refr_urlpath AS referralPath, v.mkt_campaign AS campaign, v.mkt_source AS source, v.mkt_medium AS medium
FROM touch_views v LEFT JOIN user_mapping m ON m.domain_userid = v.domain_userid"""

CONVERSIONS_WITH_USER_MAPPING_SQL = f"""SELECT {_MAPPED_CUSTOMER} AS customerId, v.derived_tstamp AS conversionTimestamp,
       v.tr_total AS revenue
FROM web_events v LEFT JOIN user_mapping m ON m.domain_userid = v.domain_userid
WHERE v.tr_total > 0 AND {_utc_date('v.derived_tstamp')} BETWEEN DATE '2017-07-03' AND DATE '2017-08-01'"""

INTRASESSION_SESSIONS_SQL = f"WITH {_views_cte(first_view_only=False)},\n{_sessions_cte()}\nSELECT * FROM sessions"

_TRANSACTION = "event = 'transaction'"
CONVERSIONS_CUSTOM_RULE_SQL = f"WITH {_conversions_cte(condition=_TRANSACTION)}\nSELECT * FROM conversions"

CONVERSIONS_CART_VALUE_SQL = f"WITH {_conversions_cte(value='checkout_ctx[1].cart_value')}\nSELECT * FROM conversions"

CUSTOM_CHANNEL_RULES_SQL = f"""WITH {_views_cte()}
SELECT CASE WHEN lower(trim(mkt_medium)) IN ('cpc', 'ppc') THEN 'Search_Paid'
            WHEN lower(trim(mkt_medium)) IN ('social', 'paid_social') THEN 'Social'
            WHEN lower(trim(mkt_medium)) IN ('email', 'e-mail') THEN 'Email'
            WHEN lower(trim(mkt_source)) = '(direct)' OR lower(trim(mkt_medium)) = '(none)' THEN 'Direct'
            ELSE 'Other' END AS channel,
       CAST(count(*) AS BIGINT) AS number_of_events
FROM touch_views GROUP BY 1"""

LOOKBACK_TOUCH_PAIRS_SQL = f"""WITH {_BASE}
SELECT c.customerId, c.conversionTimestamp, c.revenue, s.visitStartTimestamp, s.channel
FROM conversions c JOIN sessions s ON s.customerId = c.customerId
 AND {_day_gap('s.visitStartTimestamp', 'c.conversionTimestamp')} BETWEEN 0 AND 30"""

TIME_TO_CONVERSION_SQL = f"""WITH {_BASE}
SELECT c.customerId, c.conversionTimestamp, c.revenue, min(s.visitStartTimestamp) AS first_touch_tstamp,
       CAST(trunc((epoch_us(c.conversionTimestamp) - epoch_us(min(s.visitStartTimestamp))) / 1000000) AS BIGINT)
           AS seconds_to_conversion
FROM (SELECT DISTINCT * FROM conversions) c JOIN sessions s ON s.customerId = c.customerId
 AND {_day_gap('s.visitStartTimestamp', 'c.conversionTimestamp')} BETWEEN 0 AND 30
GROUP BY c.customerId, c.conversionTimestamp, c.revenue"""

UNMATCHED_CHANNEL_AUDIT_SQL = f"""WITH {SESSIONS_CTE}
SELECT medium, source, campaign, CAST(count(*) AS BIGINT) AS sessions
FROM sessions WHERE channel = 'Unmatched_Channel' GROUP BY ALL"""

HEAVY_CUSTOMERS_SQL = f"""WITH {SESSIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, customerId) AS INT) AS rank, customerId,
       CAST(count(*) AS BIGINT) AS touches, min(visitStartTimestamp) AS first_touch,
       max(visitStartTimestamp) AS last_touch
FROM sessions WHERE customerId IS NOT NULL GROUP BY customerId
ORDER BY rank LIMIT 100"""

CUSTOMER_JOURNEY_SUMMARY_SQL = f"""WITH {_BASE},
t AS (SELECT customerId, count(*) AS n, min(visitStartTimestamp) AS lo, max(visitStartTimestamp) AS hi
      FROM sessions WHERE customerId IS NOT NULL GROUP BY 1),
c AS (SELECT customerId, count(*) AS n, sum(revenue) AS revenue, min(conversionTimestamp) AS lo,
             max(conversionTimestamp) AS hi FROM conversions WHERE customerId IS NOT NULL GROUP BY 1)
SELECT coalesce(t.customerId, c.customerId) AS customerId, CAST(coalesce(t.n, 0) AS BIGINT) AS touches,
       CAST(coalesce(c.n, 0) AS BIGINT) AS conversions, c.revenue,
       least(t.lo, c.lo) AS first_seen, greatest(t.hi, c.hi) AS last_seen
FROM t FULL OUTER JOIN c ON t.customerId = c.customerId"""

DAILY_CHANNEL_TOUCHES_SQL = f"""WITH {SESSIONS_CTE}
SELECT {_utc_date('visitStartTimestamp')} AS day, channel, CAST(count(*) AS BIGINT) AS touches,
       CAST(count(DISTINCT customerId) AS BIGINT) AS customers
FROM sessions GROUP BY ALL"""

CHANNEL_SPEND_FROM_COSTS_SQL = f"""SELECT {_channel()} AS channel, sum(spend) AS spend
FROM (SELECT DISTINCT ON (cost_id) * FROM channel_costs
      WHERE cost_date BETWEEN DATE '2017-07-03' AND DATE '2017-08-01')
GROUP BY 1"""

PATH_LENGTH_DISTRIBUTION_SQL = f"""WITH {ALL_TABLES_CTE}
SELECT outcome, CAST(path_length AS INT) AS path_length, CAST(count(*) AS BIGINT) AS paths FROM (
    SELECT 'conversion' AS outcome, CASE WHEN path = '' THEN 0 ELSE len(string_split(path, ' > ')) END AS path_length
    FROM conv_paths
    UNION ALL
    SELECT 'non_conversion', CASE WHEN path = '' THEN 0 ELSE len(string_split(path, ' > ')) END FROM nc_paths)
GROUP BY ALL"""

TOP_PATHS_BY_CONVERSIONS_SQL = f"""WITH {ALL_TABLES_CTE}
SELECT CAST(row_number() OVER (ORDER BY conversions DESC, transformedPath) AS INT) AS rank, *
FROM summary ORDER BY rank LIMIT 20"""

_FIRST_LAST = f"""WITH {_NUMBERED_TOUCHES}
SELECT channel, CAST(count(*) AS BIGINT) AS conversions, sum(revenue) AS revenue
FROM (SELECT DISTINCT {_KEY}, channel FROM numbered WHERE pos = {{pos}}) GROUP BY channel"""

FIRST_TOUCH_ATTRIBUTION_SQL = _FIRST_LAST.format(pos="1")

LAST_TOUCH_ATTRIBUTION_SQL = _FIRST_LAST.format(pos="len")

LINEAR_ATTRIBUTION_SQL = f"""WITH {_NUMBERED_TOUCHES}
SELECT channel, sum(1.0 / len) AS conversions, sum(revenue / len) AS revenue FROM numbered GROUP BY channel"""

CHANNEL_TRANSITION_COUNTS_SQL = f"""WITH {ALL_TABLES_CTE},
seqs AS (
    SELECT list_concat(['(start)'], CASE WHEN transformedPath = '' THEN [] ELSE string_split(transformedPath, ' > ') END,
                       ['(conversion)']) AS s FROM conv_paths
    UNION ALL
    SELECT list_concat(['(start)'], CASE WHEN transformedPath = '' THEN [] ELSE string_split(transformedPath, ' > ') END,
                       ['(null)']) FROM nc_paths
)
SELECT s[i] AS from_state, s[i + 1] AS to_state, CAST(count(*) AS BIGINT) AS transitions
FROM seqs, range(1, len(s)) AS r(i) GROUP BY ALL"""

CHANNEL_CONVERSION_RATES_SQL = f"""WITH {ALL_TABLES_CTE},
members AS (SELECT DISTINCT transformedPath, unnest(string_split(transformedPath, ' > ')) AS channel
            FROM summary WHERE transformedPath <> '')
SELECT m.channel, CAST(sum(s.conversions) AS BIGINT) AS conversions,
       CAST(sum(s.nonConversions) AS BIGINT) AS nonConversions,
       sum(s.conversions) / (sum(s.conversions) + sum(s.nonConversions)) AS rate
FROM members m JOIN summary s ON s.transformedPath = m.transformedPath GROUP BY m.channel"""

DEDUPE_EVENTS_SQL = """SELECT event_id, min(collector_tstamp) AS collector_tstamp, CAST(count(*) AS BIGINT) AS copies
FROM web_events GROUP BY event_id"""

VALIDATE_EVENTS_SQL = """SELECT CASE WHEN derived_tstamp IS NULL THEN 'missing_time'
            WHEN domain_userid IS NULL AND (user_id IS NULL OR user_id = '') THEN 'missing_identity'
            ELSE 'valid' END AS status,
       CAST(count(*) AS BIGINT) AS rows
FROM web_events GROUP BY 1"""

# Leave-one-out fractions.  Paths in the summary have no equal neighbours,
# so removing step i can only make steps i-1 and i+1 equal; the shortened
# path then skips step i+1 as well.
FRACTIONS_CTE = """conv_steps AS (
    SELECT transformedPath, string_split(transformedPath, ' > ') AS steps,
           conversions / (conversions + nonConversions) AS rate
    FROM summary WHERE conversions > 0 AND transformedPath <> ''
),
step_rows AS (
    SELECT c.transformedPath, c.steps, c.rate, r.i, c.steps[r.i] AS step, len(c.steps) AS n
    FROM conv_steps c, range(1, len(c.steps) + 1) AS r(i)
),
shortened AS (
    SELECT *, array_to_string(list_concat(steps[1:i - 1],
               CASE WHEN i > 1 AND i < n AND steps[i - 1] = steps[i + 1] THEN steps[i + 2:] ELSE steps[i + 1:] END),
               ' > ') AS short_path
    FROM step_rows
),
marginals AS (
    SELECT s.transformedPath, s.step, s.steps[s.n] AS last_step,
           greatest(s.rate - coalesce(x.conversions / (x.conversions + x.nonConversions), 0), 0) AS m
    FROM shortened s LEFT JOIN summary x ON x.transformedPath = s.short_path
),
per_channel AS (
    SELECT transformedPath, step AS channel, any_value(last_step) AS last_step, sum(m) AS m
    FROM marginals GROUP BY transformedPath, step
),
fractions AS (
    SELECT transformedPath, channel,
           CASE WHEN sum(m) OVER (PARTITION BY transformedPath) > 0 THEN m / sum(m) OVER (PARTITION BY transformedPath)
                WHEN channel = last_step THEN 1.0 ELSE 0.0 END AS fraction
    FROM per_channel
)"""

_WITH_FRACTIONS = f"WITH {ALL_TABLES_CTE},\n{FRACTIONS_CTE}"

PATH_ATTRIBUTION_FRACTIONS_SQL = f"{_WITH_FRACTIONS}\nSELECT * FROM fractions WHERE fraction > 0"

_REPORT_CTE = """report AS (
    SELECT f.channel, sum(f.fraction * s.conversions) AS conversions,
           sum(f.fraction * coalesce(s.revenue, 0)) AS revenue
    FROM fractions f JOIN summary s ON s.transformedPath = f.transformedPath
    WHERE f.fraction > 0 GROUP BY f.channel
)"""

CHANNEL_REPORT_SQL = f"{_WITH_FRACTIONS},\n{_REPORT_CTE}\nSELECT * FROM report"

_ROAS_SELECT = """SELECT r.channel, r.conversions, r.revenue, p.spend,
       CASE WHEN p.spend IS NULL OR p.spend = 0 THEN NULL ELSE r.revenue / p.spend END AS roas
FROM report r LEFT JOIN {spend} p ON p.channel = r.channel"""

ROAS_REPORT_SQL = f"{_WITH_FRACTIONS},\n{_REPORT_CTE}\n" + _ROAS_SELECT.format(spend="planned_spend")

ROAS_FROM_COSTS_SQL = (f"{_WITH_FRACTIONS},\n{_REPORT_CTE},\ncost_spend AS ({CHANNEL_SPEND_FROM_COSTS_SQL})\n"
                       + _ROAS_SELECT.format(spend="cost_spend"))

_LABELS = ("Paid_Search_Brand", "Paid_Search_Generic", "Paid_Search_Other", "Organic_Search", "Display_Prospecting",
           "Display_Retargeting", "Display_Other", "Video", "Paid_Social_Prospecting", "Paid_Social_Retargeting",
           "Paid_Social_Other", "Direct", "Referral", "Email", "Other_Advertising", "Unmatched_Channel")

ATTRIBUTED_PATH_SUMMARY_SQL = f"""{_WITH_FRACTIONS}
SELECT s.transformedPath, s.conversions, s.nonConversions, s.revenue,
       {", ".join(f"CAST(coalesce(sum(f.fraction) FILTER (WHERE f.channel = '{c}'), 0) AS DOUBLE) AS {c}" for c in _LABELS)}
FROM summary s LEFT JOIN fractions f ON f.transformedPath = s.transformedPath AND f.fraction > 0
GROUP BY s.transformedPath, s.conversions, s.nonConversions, s.revenue"""

# --- variants of the whole pipeline -------------------------------------------

_MAPPED_SESSIONS_CTE = f"""{_views_cte()},
sessions AS (
    SELECT {_MAPPED_CUSTOMER} AS customerId, v.derived_tstamp AS visitStartTimestamp,
           {_channel('v.mkt_medium', 'v.mkt_source', 'v.mkt_campaign')} AS channel,
           v.refr_urlpath AS referralPath, v.mkt_campaign AS campaign, v.mkt_source AS source, v.mkt_medium AS medium
    FROM touch_views v LEFT JOIN user_mapping m ON m.domain_userid = v.domain_userid
)"""

ATTRIBUTION_WITH_STITCHING_SQL = f"""WITH {_MAPPED_SESSIONS_CTE},
conversions AS ({CONVERSIONS_WITH_USER_MAPPING_SQL}),
{CONVERSION_PATHS_CTE},
{NON_CONVERSION_PATHS_CTE},
{SUMMARY_CTE}
SELECT * FROM summary"""

_DEDUPED_CTE = """deduped AS (
    SELECT * FROM web_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY collector_tstamp) = 1
)"""

PATH_SUMMARY_DEDUPED_EVENTS_SQL = f"""WITH {_DEDUPED_CTE},
{_views_cte(source='deduped')},
{_sessions_cte()},
{_conversions_cte(source='deduped')},
{CONVERSION_PATHS_CTE},
{NON_CONVERSION_PATHS_CTE},
{SUMMARY_CTE}
SELECT * FROM summary"""

# Custom chain: drop Unmatched_Channel unless it is all there is, then
# collapse repeats; the untrimmed touch rows come from the usual CTEs.
PATH_SUMMARY_CUSTOM_CHAIN_SQL = f"""WITH {ALL_TABLES_CTE},
conv_kept AS (
    SELECT *, lag(channel) OVER (PARTITION BY customerId, conversionTimestamp, revenue
                                 ORDER BY visitStartTimestamp, channel) AS prev2
    FROM (SELECT *, bool_and(channel = 'Unmatched_Channel')
                        OVER (PARTITION BY customerId, conversionTimestamp, revenue) AS all_unmatched
          FROM conv_touches)
    WHERE all_unmatched OR channel <> 'Unmatched_Channel'
),
conv_custom AS (
    SELECT k.customerId, k.revenue,
           coalesce(string_agg(o.channel, ' > ' ORDER BY o.visitStartTimestamp, o.channel)
                    FILTER (WHERE o.prev2 IS DISTINCT FROM o.channel), '') AS transformedPath
    FROM conv_keys k LEFT JOIN conv_kept o ON o.customerId = k.customerId
     AND o.conversionTimestamp = k.conversionTimestamp AND o.revenue = k.revenue
    GROUP BY k.customerId, k.conversionTimestamp, k.revenue
),
nc_kept AS (
    SELECT *, lag(channel) OVER (PARTITION BY customerId ORDER BY visitStartTimestamp, channel) AS prev2
    FROM (SELECT *, bool_and(channel = 'Unmatched_Channel') OVER (PARTITION BY customerId) AS all_unmatched
          FROM nc_ordered)
    WHERE all_unmatched OR channel <> 'Unmatched_Channel'
),
nc_custom AS (
    SELECT a.customerId,
           coalesce(string_agg(o.channel, ' > ' ORDER BY o.visitStartTimestamp, o.channel)
                    FILTER (WHERE o.prev2 IS DISTINCT FROM o.channel), '') AS transformedPath
    FROM nc_anchor a LEFT JOIN nc_kept o ON o.customerId = a.customerId
    GROUP BY a.customerId
)
SELECT coalesce(c.transformedPath, n.transformedPath) AS transformedPath,
       CAST(coalesce(c.conversions, 0) AS BIGINT) AS conversions,
       CAST(coalesce(n.nonConversions, 0) AS BIGINT) AS nonConversions, c.revenue
FROM (SELECT transformedPath, count(*) AS conversions, sum(revenue) AS revenue FROM conv_custom GROUP BY 1) c
FULL OUTER JOIN (SELECT transformedPath, count(*) AS nonConversions FROM nc_custom GROUP BY 1) n
  ON c.transformedPath = n.transformedPath"""


def _lookback_report(days: int) -> str:
    first_day = f"DATE '2017-07-03' - INTERVAL {days + 1} DAY"
    views = _views_cte().replace("DATE '2017-06-02'", f"CAST({first_day} AS DATE)")
    return f"""(WITH {views},
{_sessions_cte()},
{CONVERSIONS_CTE},
{_conversion_paths_cte(days=days)},
{_non_conversion_paths_cte(days)},
{SUMMARY_CTE},
{FRACTIONS_CTE},
{_REPORT_CTE}
SELECT CAST({days} AS INT) AS lookback_days, channel, conversions, revenue FROM report)"""


LOOKBACK_SENSITIVITY_REPORT_SQL = "\nUNION ALL\n".join(_lookback_report(d) for d in (7, 14, 30))

_ROAS_CTE = "roas AS (" + _ROAS_SELECT.format(spend="planned_spend") + ")"

DATED_REPORT_WRITE_SQL = (f"{_WITH_FRACTIONS},\n{_REPORT_CTE},\n{_ROAS_CTE}\n"
                          "SELECT DATE '2017-08-01' AS report_date, * FROM roas")

FULL_REBUILD_SQL = f"""{_WITH_FRACTIONS},
{_REPORT_CTE},
{_ROAS_CTE}
SELECT 'sessions_by_customer_id' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM sessions
UNION ALL SELECT 'conversions_by_customer_id', count(*) FROM conversions
UNION ALL SELECT 'paths_to_conversion', count(*) FROM conv_paths
UNION ALL SELECT 'paths_to_non_conversion', count(*) FROM nc_paths
UNION ALL SELECT 'path_summary', count(*) FROM summary
UNION ALL SELECT 'channel_counts', count(*) FROM (SELECT DISTINCT channel, campaign, source, medium FROM sessions)
UNION ALL SELECT 'channel_spend', count(DISTINCT channel) FROM sessions
UNION ALL SELECT 'roas_report', count(*) FROM roas"""

STREAMING_HOURLY_CHANNEL_TOUCHES_SQL = f"""SELECT date_trunc('hour', timezone('UTC', derived_tstamp)) AS hour,
       {_channel()} AS channel,
       CAST(count(*) FILTER (WHERE epoch_us(collector_tstamp) - epoch_us(derived_tstamp) <= 21600000000) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE epoch_us(collector_tstamp) - epoch_us(derived_tstamp) > 21600000000) AS BIGINT) AS late
FROM web_events WHERE event = 'page_view' AND derived_tstamp IS NOT NULL
GROUP BY 1, 2"""

# The continuous jobs end with exactly the batch tables.
STREAMING_SESSIONS_SQL = SESSIONS_BY_CUSTOMER_ID_SQL
STREAMING_CONVERSIONS_SQL = CONVERSIONS_BY_CUSTOMER_ID_SQL
STREAMING_CHANNEL_COUNTS_SQL = CHANNEL_COUNTS_SQL
STREAMING_PATHS_TO_CONVERSION_SQL = PATHS_TO_CONVERSION_SQL
# The stream emits each event id at its first copy in stored (arrival) order.
STREAMING_DEDUPE_EVENTS_SQL = """SELECT event_id, arg_min(collector_tstamp, rn) AS collector_tstamp
FROM (SELECT event_id, collector_tstamp, row_number() OVER () AS rn FROM web_events)
GROUP BY event_id"""
INCREMENTAL_SESSIONS_MERGE_SQL = SESSIONS_BY_CUSTOMER_ID_SQL
INCREMENTAL_PATH_SUMMARY_REFRESH_SQL = PATH_SUMMARY_SQL

# Rows without a login of their own take the latest one of their cookie.
_WITH_KNOWN_LOGINS_CTE = f"""logins AS ({BUILD_USER_MAPPING_SQL}),
known AS (
    SELECT e.* REPLACE (CASE WHEN e.user_id <> '' THEN e.user_id ELSE l.user_id END AS user_id)
    FROM web_events e LEFT JOIN logins l ON l.domain_userid = e.domain_userid
)"""

STITCHED_HISTORY_REFRESH_SQL = f"""WITH {_WITH_KNOWN_LOGINS_CTE},
{_views_cte(source='known')},
{_sessions_cte()},
{_conversions_cte(source='known')},
{CONVERSION_PATHS_CTE},
{NON_CONVERSION_PATHS_CTE},
{SUMMARY_CTE}
SELECT * FROM summary"""


def _joined(alias: str, select: str) -> str:
    return (f"LEFT JOIN ({select}) {alias} ON {alias}.customerId = k.customerId "
            f"AND {alias}.conversionTimestamp = k.conversionTimestamp AND {alias}.revenue = k.revenue")


PATH_FUNCTIONS_IN_SQL_SQL = f"""WITH {_NUMBERED_TOUCHES}
SELECT k.customerId, k.conversionTimestamp, k.revenue,
       coalesce(t.p, '') AS p_trim, coalesce(u.p, '') AS p_unique, c.transformedPath AS p_exposure,
       coalesce(f.p, '') AS p_first, coalesce(q.p, '') AS p_frequency,
       coalesce(r.p, '') AS p_remove_if_not_all, coalesce(l.p, '') AS p_remove_if_last_and_not_all
FROM conv_keys k
JOIN conv_paths c ON c.customerId IS NOT DISTINCT FROM k.customerId AND c.conversionTimestamp = k.conversionTimestamp
 AND c.revenue = k.revenue
{_joined('t', _PATH_TRIM_SELECT)}
{_joined('u', _PATH_UNIQUE_SELECT)}
{_joined('f', _PATH_FIRST_SELECT)}
{_joined('q', _PATH_FREQUENCY_SELECT)}
{_joined('r', _PATH_REMOVE_IF_NOT_ALL_SELECT)}
{_joined('l', _PATH_REMOVE_IF_LAST_AND_NOT_ALL_SELECT)}"""

POSITION_BASED_ATTRIBUTION_SQL = f"""WITH {_NUMBERED_TOUCHES}
SELECT channel,
       sum(CASE WHEN len = 1 THEN 1.0 WHEN len = 2 THEN 0.5 WHEN pos = 1 OR pos = len THEN 0.4
                ELSE 0.2 / (len - 2) END) AS conversions,
       sum(revenue * CASE WHEN len = 1 THEN 1.0 WHEN len = 2 THEN 0.5 WHEN pos = 1 OR pos = len THEN 0.4
                          ELSE 0.2 / (len - 2) END) AS revenue
FROM numbered GROUP BY channel"""

# Cookies reachable from each cookie through shared logins.
IDENTITY_COMPONENTS_SQL = """WITH RECURSIVE edges AS (
    SELECT DISTINCT domain_userid AS cookie, user_id AS login
    FROM (SELECT domain_userid, user_id FROM web_events UNION ALL SELECT domain_userid, user_id FROM user_mapping)
    WHERE domain_userid IS NOT NULL AND user_id IS NOT NULL AND user_id <> ''
),
reach(cookie, other) AS (
    SELECT DISTINCT cookie, cookie FROM edges
    UNION
    SELECT r.cookie, e2.cookie FROM reach r JOIN edges e1 ON e1.cookie = r.other JOIN edges e2 ON e2.login = e1.login
),
comp AS (SELECT cookie, min(other) AS component_id, count(DISTINCT other) AS cookies FROM reach GROUP BY cookie),
logins AS (SELECT c.component_id, count(DISTINCT e.login) AS logins
           FROM comp c JOIN edges e ON e.cookie = c.cookie GROUP BY c.component_id)
SELECT c.cookie AS domain_userid, c.component_id, CAST(c.cookies AS BIGINT) AS cookies, CAST(l.logins AS BIGINT) AS logins
FROM comp c JOIN logins l ON l.component_id = c.component_id"""

DAILY_CHANNEL_ROAS_SQL = f"""{_WITH_FRACTIONS},
credit AS (
    SELECT {_utc_date('c.conversionTimestamp')} AS day, f.channel, sum(f.fraction) AS conversions,
           sum(f.fraction * coalesce(c.revenue, 0)) AS revenue
    FROM conv_paths c JOIN fractions f ON f.transformedPath = c.transformedPath
    WHERE f.fraction > 0 GROUP BY ALL
),
spend AS (
    SELECT cost_date AS day, {_channel()} AS channel, sum(spend) AS spend
    FROM (SELECT DISTINCT ON (cost_id) * FROM channel_costs
          WHERE cost_date BETWEEN DATE '2017-07-03' AND DATE '2017-08-01')
    GROUP BY ALL
)
SELECT coalesce(c.day, s.day) AS day, coalesce(c.channel, s.channel) AS channel,
       coalesce(c.conversions, 0.0) AS conversions, coalesce(c.revenue, 0.0) AS revenue, s.spend,
       CASE WHEN s.spend IS NULL OR s.spend = 0 THEN NULL ELSE coalesce(c.revenue, 0.0) / s.spend END AS roas
FROM credit c FULL OUTER JOIN spend s ON s.day = c.day AND s.channel = c.channel"""
