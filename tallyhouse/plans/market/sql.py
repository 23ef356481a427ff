"""DuckDB SQL equivalents of the market reports over the raw tables. Amounts are integers scaled by 100."""

from tallyhouse.plans.sql_fragments import divide_half_even, round_ratio

_BRANDS = "'Aurvex', 'Brelio', 'Cyndor', 'Dovrin', 'Elquor', 'Fenzia'"
_SIZES = "'77+', '75', '70', '65', '55-58', '50', '43', '40', '32'"
_PREMIUM_BANDS = (
    "'2000$+', '1500$-2000$', '1000$-1500$', '800$-1000$', '700$-800$', '500$-700$'"
)
_SIZE = "CASE WHEN size_cluster IN ('55', '58') THEN '55-58' WHEN size_cluster = '>75' THEN '77+' ELSE size_cluster END"
_BAND = """CASE WHEN price_cluster IN ('<200$', '200$-300$', '300$-500$') THEN '<500$'
                WHEN price_cluster IN ('2000$-2500$', '2500$+') THEN '2000$+' ELSE price_cluster END"""


def _parse_week_end(label: str) -> str:
    end_date_text = f"regexp_extract({label}, '^[^-]*- *([A-Z][a-z][a-z] [0-9][0-9]? [0-9]{{4}}) *$', 1)"
    return f"try_strptime({end_date_text}, '%b %d %Y')::DATE"


def _parse_scaled_int(text: str, scale: int) -> str:
    numeric_text = f"nullif(regexp_extract({text}, '^-?[0-9]{{1,12}}([.][0-9]{{1,{scale}}})?$'), '')"
    return f"({numeric_text}::DECIMAL(38, {scale}) * {10**scale})::HUGEINT"


def _hundredths_to_decimal(hundredths: str, precision: int = 28) -> str:
    return f"(({hundredths})::DECIMAL(30, 0) * 0.01)::DECIMAL({precision}, 2)"


def _subtract_ratios(
    num: str, den: str, prior_num: str, prior_den: str
) -> tuple[str, str]:
    return (
        f"({num}) * ({prior_den}) - ({prior_num}) * ({den})",
        f"({den}) * ({prior_den})",
    )


_PARSED = f"""
SELECT *, {_parse_week_end("time_period")} AS week_end,
       {_parse_scaled_int("translate(dollars, '()$, ', '-')", 2)} AS d, {_parse_scaled_int("translate(units, '()$, ', '-')", 2)} AS u,
       time_period || size_cluster || quantum_dot || tv_series || brand || outlet || price_cluster
           || software_service || dollars || units IS NOT NULL AS is_complete,
       is_complete AND week_end IS NOT NULL AND d IS NOT NULL AND u IS NOT NULL AS is_usable
FROM pos_weekly"""
_SALES = (
    f"(SELECT *, {_SIZE} AS size, {_BAND} AS band FROM ({_PARSED}) WHERE is_usable)"
)

POS_EXPORT_LOAD = f"""
SELECT line_id, export_date, week_end, size AS size_cluster, quantum_dot, tv_series, brand, outlet,
       band AS price_cluster, software_service, {_hundredths_to_decimal("d", 18)} AS dollars, {_hundredths_to_decimal("u", 18)} AS units
FROM {_SALES}"""

POS_EXPORT_AUDIT = f"""
SELECT export_date, count(*) AS n_lines,
       count(*) FILTER (NOT is_complete) AS n_incomplete,
       count(*) FILTER (is_complete AND week_end IS NULL) AS n_bad_period,
       count(*) FILTER (is_complete AND week_end IS NOT NULL AND NOT is_usable) AS n_bad_amount,
       count(*) FILTER (is_usable) AS n_loaded,
       count(*) FILTER (is_usable AND export_date - week_end > 7) AS n_late,
       count(*) FILTER (is_usable AND copy_no > 1) AS n_repeated,
       {_hundredths_to_decimal("coalesce(sum(d) FILTER (is_usable), 0)")} AS dollars_loaded,
       {_hundredths_to_decimal("coalesce(sum(d) FILTER (NOT is_usable), 0)")} AS dollars_dropped
FROM (SELECT *, row_number() OVER (PARTITION BY export_date, time_period, size_cluster, quantum_dot, tv_series,
                                   brand, outlet, price_cluster, software_service, dollars, units) AS copy_no
      FROM ({_PARSED}))
GROUP BY export_date"""

PERIOD_CALENDAR = f"""
WITH weeks AS (
    SELECT week_end, count(*) AS n_lines, (row_number() OVER (ORDER BY min(line_id)))::INTEGER AS seen_order
    FROM {_SALES} GROUP BY week_end),
years AS (SELECT *, (seen_order - 1) // 52 + 1 AS year_no, (seen_order - 1) % 52 + 1 AS week_in_year FROM weeks)
SELECT *, year_no = max(year_no) OVER () AS is_ytd,
       year_no = max(year_no) OVER () AND rank() OVER (ORDER BY seen_order DESC) <= 4 AS is_recent,
       (dayofyear(week_end) // 7)::INTEGER AS brief_week, week(week_end)::INTEGER AS iso_week
FROM years"""

_PERIOD_SALES = f"""
this_year AS (SELECT * FROM {_SALES} QUALIFY year(week_end) = max(year(week_end)) OVER ()),
sales AS (
    SELECT *, year(week_end) || 'YTD' AS period FROM this_year
    UNION ALL
    SELECT *, strftime(week_end, '%y') || 'W' || dense_rank() OVER (ORDER BY week_end) FROM this_year
    QUALIFY dense_rank() OVER (ORDER BY week_end DESC) <= 4)"""


def _cell_sums(
    segments: str, in_segment: str, is_listed: str, outlet: str = "'all'"
) -> str:
    matches_entity = "entity IN ('Industry', brand)"
    sum_exprs = ", ".join(
        f"coalesce(sum({measure}) FILTER ({condition}), 0) AS {name}_{measure}"
        for measure in "du"
        for name, condition in (
            ("cell", f"{matches_entity} AND (segment = 'Total' OR {in_segment})"),
            (
                "listed_cell",
                f"{matches_entity} AND {is_listed} AND (segment = 'Total' OR {in_segment})",
            ),
            (
                "base",
                f"if(entity = 'Industry', segment != '500$+' OR {is_listed}, segment = 'Total' OR {in_segment})",
            ),
        )
    )
    return f"""(
    WITH {_PERIOD_SALES},
    totals AS (SELECT {outlet} AS outlet, period, size, band, brand, sum(d) AS d, sum(u) AS u FROM sales GROUP BY ALL),
    cells AS (
        SELECT *, unnest(['Total', {segments}]) AS segment
        FROM (SELECT *, unnest(['Industry', {_BRANDS}]) AS entity
              FROM (SELECT outlet, unnest((SELECT list(DISTINCT period) FROM totals)) AS period
                    FROM (SELECT DISTINCT outlet FROM totals))))
    SELECT outlet, segment, entity, period, {sum_exprs}
    FROM cells LEFT JOIN totals USING (outlet, period) GROUP BY outlet, segment, entity, period)"""


def _share_hundredths(measure: str) -> str:
    return f"if(base_{measure} = 0, NULL, greatest({divide_half_even(f'cell_{measure} * 10000', f'base_{measure}')}, 0))"


_SIZE_CELLS = _cell_sums(_SIZES, "segment = size", f"size IN ({_SIZES})")
_OUTLET_CELLS = _cell_sums(_SIZES, "segment = size", f"size IN ({_SIZES})", "outlet")
_BAND_CELLS = _cell_sums(
    f"{_PREMIUM_BANDS}, '<500$', '500$+'",
    f"if(segment = '500$+', band IN ({_PREMIUM_BANDS}), segment = band)",
    f"band IN ({_PREMIUM_BANDS}, '<500$')",
)

SIZE_SHARE_MAP = f"""
SELECT segment, entity, period, {_share_hundredths("d")} / 100 AS dollar_share,
       {_share_hundredths("u")} / 100 AS unit_share
FROM {_SIZE_CELLS}"""

CHANNEL_SHARE_MAP = f"""
SELECT outlet, segment, entity, period, {_share_hundredths("u")} / 100 AS unit_share FROM {_OUTLET_CELLS}"""

PRICE_BAND_SHARE_MAP = f"""
SELECT segment, entity, period, {_share_hundredths("d")} / 100 AS dollar_share FROM {_BAND_CELLS}"""

PRICE_INDEX_MAP = f"""
SELECT segment, entity, period, coalesce({divide_half_even("ds * 100", "us")}, 0)::BIGINT AS price_index
FROM (SELECT *, {_share_hundredths("d")} AS ds, {_share_hundredths("u")} AS us FROM {_SIZE_CELLS})"""

VOLUME_PRICE_MAP = f"""
SELECT segment, entity, period, {_hundredths_to_decimal("listed_cell_u")} AS units, {_hundredths_to_decimal("listed_cell_d")} AS dollars,
       coalesce({divide_half_even("listed_cell_d", "listed_cell_u")}, 0)::BIGINT AS average_price
FROM {_SIZE_CELLS}"""

VALUE_MAP_REPORT = f"""
WITH shares AS ({SIZE_SHARE_MAP}), volumes AS ({VOLUME_PRICE_MAP}),
channel AS (SELECT * FROM ({CHANNEL_SHARE_MAP}) WHERE outlet = 'Remaining Retail'),
cells AS (
    SELECT 'dollar_share' AS report, segment, entity, period, 1 AS report_no, dollar_share AS cell_value FROM shares
    UNION ALL SELECT 'unit_share', segment, entity, period, 2, unit_share FROM shares
    UNION ALL SELECT 'channel_share', segment, entity, period, 3, channel.unit_share
              FROM shares LEFT JOIN channel USING (segment, entity, period)
    UNION ALL SELECT 'price_index', segment, entity, period, 4, price_index FROM ({PRICE_INDEX_MAP})
    UNION ALL SELECT 'price_band_share', segment, entity, period, 5, dollar_share FROM ({PRICE_BAND_SHARE_MAP})
    UNION ALL SELECT 'units', segment, entity, period, 6, units::VARCHAR::DOUBLE FROM volumes
    UNION ALL SELECT 'average_price', segment, entity, period, 7, average_price FROM volumes)
SELECT report, segment, entity, period, report_no,
       list_position(if(report_no = 5, ['Total', {_PREMIUM_BANDS}, '<500$', '500$+'], ['Total', {_SIZES}]),
                     segment) AS row_order,
       cell_value
FROM cells"""

_WIDE_COLUMNS = ", ".join(
    f"max(shown) FILTER (entity = '{entity}' AND slot = {slot}) AS {entity.lower()}_{suffix}"
    for entity in (
        "Industry",
        "Aurvex",
        "Brelio",
        "Cyndor",
        "Dovrin",
        "Elquor",
        "Fenzia",
    )
    for suffix, slot in (("ytd", 0), ("w1", 4), ("w2", 3), ("w3", 2), ("w4", 1))
)
VALUE_MAP_WIDE = f"""
SELECT report, segment, report_no, row_order, {_WIDE_COLUMNS}
FROM (SELECT *, try_cast(split_part(period, 'W', 2) AS INTEGER) AS week_no,
             dense_rank() OVER (ORDER BY week_no DESC NULLS FIRST) - 1 AS slot,
             CASE WHEN report LIKE '%share' THEN cell_value || '%'
                  WHEN report = 'average_price' THEN '$' || cell_value::BIGINT
                  ELSE regexp_replace(cell_value::VARCHAR, '[.]0$', '') END AS shown
      FROM ({VALUE_MAP_REPORT}))
GROUP BY ALL"""

SALES_GROWTH = f"""
WITH totals AS (
    SELECT week_end, grouping(brand) = 1 AS is_industry, coalesce(brand, 'Industry') AS entity, sum(d) AS d, sum(u) AS u
    FROM {_SALES} GROUP BY GROUPING SETS ((week_end, brand), (week_end)))
SELECT t.week_end, t.is_industry, t.entity, {_hundredths_to_decimal("t.d")} AS dollars, {_hundredths_to_decimal("t.u")} AS units,
       {round_ratio("(t.d - lw.d) * 100", "lw.d", 1)} AS dollars_wow,
       {round_ratio("(t.d - ly.d) * 100", "ly.d", 1)} AS dollars_yoy,
       {round_ratio("(t.u - lw.u) * 100", "lw.u", 1)} AS units_wow,
       {round_ratio("(t.u - ly.u) * 100", "ly.u", 1)} AS units_yoy
FROM totals t
LEFT JOIN totals lw ON (lw.is_industry, lw.entity, lw.week_end) = (t.is_industry, t.entity, t.week_end - 7)
LEFT JOIN totals ly ON (ly.is_industry, ly.entity, ly.week_end) = (t.is_industry, t.entity, t.week_end - 364)"""


def _period_comparison(
    market: str, period: str = "week_end", lags: tuple[str, str] = ("7 DAY", "364 DAY")
) -> str:
    """Build a subquery of brand (d, u) and market (md, mu) totals: current (0), lagged (1, 2) and YTD (3)."""
    return f"""(
    WITH brands AS (
        SELECT period, market, brand, sum(d) AS d, sum(u) AS u
        FROM (SELECT *, {period} AS period, unnest({market}) AS market FROM {_SALES}) GROUP BY ALL),
    markets AS (
        SELECT period, market, sum(d) AS d, sum(u) AS u, sum(sum(d)) OVER so_far AS d3, sum(sum(u)) OVER so_far AS u3
        FROM brands GROUP BY period, market WINDOW so_far AS (PARTITION BY market, year(period) ORDER BY period))
    SELECT b.period, b.market, b.brand, b.d AS d0, b.u AS u0, m.d AS md0, m.u AS mu0,
           coalesce(b1.d, 0) AS d1, coalesce(b1.u, 0) AS u1, m1.d AS md1, m1.u AS mu1,
           coalesce(b2.d, 0) AS d2, coalesce(b2.u, 0) AS u2, m2.d AS md2, m2.u AS mu2,
           sum(b.d) OVER own AS d3, sum(b.u) OVER own AS u3, m.d3 AS md3, m.u3 AS mu3
    FROM brands b JOIN markets m ON (m.period, m.market) = (b.period, b.market)
    LEFT JOIN markets m1 ON m1.market = b.market AND m1.period = b.period - INTERVAL {lags[0]}
    LEFT JOIN markets m2 ON m2.market = b.market AND m2.period = b.period - INTERVAL {lags[1]}
    LEFT JOIN brands b1 ON b1.market = b.market AND b1.brand = b.brand AND b1.period = m1.period
    LEFT JOIN brands b2 ON b2.market = b.market AND b2.brand = b.brand AND b2.period = m2.period
    WINDOW own AS (PARTITION BY b.market, b.brand, year(b.period) ORDER BY b.period))"""


def _share_columns(measure: str, *aliases: str) -> str:
    current = (f"{measure}0 * 100", f"m{measure}0")
    ratios = [
        current,
        *(
            _subtract_ratios(*current, f"{measure}{lag} * 100", f"m{measure}{lag}")
            for lag in (1, 2)
        ),
    ]
    return ", ".join(
        f"{round_ratio(*ratio, 1)} AS {alias}" for ratio, alias in zip(ratios, aliases)
    )


def _price_index_ratio(lag: int) -> tuple[str, str]:
    return f"d{lag} * nullif(mu{lag}, 0) * 100", f"md{lag} * u{lag}"


def _price_index_columns(current: tuple[str, str]) -> str:
    ratios = {
        "bpi": current,
        "bpi_wow": _subtract_ratios(*current, *_price_index_ratio(1)),
        "bpi_yoy": _subtract_ratios(*current, *_price_index_ratio(2)),
        "bpi_ytd": _price_index_ratio(3),
    }
    return ", ".join(
        f"{divide_half_even(*ratio)}::BIGINT AS {alias}"
        for alias, ratio in ratios.items()
    )


SHARE_MOVEMENT = f"""
SELECT period AS week_end, brand, {_share_columns("d", "dollar_share", "dollar_share_wow", "dollar_share_yoy")},
       {_share_columns("u", "unit_share", "unit_share_wow", "unit_share_yoy")}
FROM {_period_comparison("['all']")}"""

_TIERS = f"""CASE WHEN band IN ('1000$-1500$', '1500$-2000$', '2000$+') THEN ['500$+', '1000$+']
                  WHEN band IN ({_PREMIUM_BANDS}) THEN ['500$+'] END"""
PREMIUM_SHARE = f"""
SELECT period AS week_end, market AS tier, brand, {_share_columns("d", "dollar_share", "share_wow", "share_yoy")}
FROM {_period_comparison(_TIERS)}"""

_RETAILER = "if(outlet = 'martovia.example', 'Martovia', outlet)"
MONTHLY_SHARE_GROWTH = f"""
SELECT period AS sales_month, market AS outlet, brand, {_hundredths_to_decimal("d0")} AS dollars,
       {_share_columns("d", "dollar_share", "share_mom", "share_yoy")}
FROM {_period_comparison(f"[{_RETAILER}]", "date_trunc('month', week_end)::DATE", ("1 MONTH", "12 MONTH"))}"""

BRAND_PRICE_INDEX = f"""
SELECT period AS week_end, brand, {_price_index_columns(("dollar_tenths * 100", "unit_tenths"))}
FROM (SELECT *, {divide_half_even("d0 * 1000", "md0")} AS dollar_tenths, {divide_half_even("u0 * 1000", "mu0")} AS unit_tenths
      FROM {_period_comparison("['all']")})"""

SIZE_PRICE_INDEX = f"""
SELECT period AS week_end, brand, market AS size_cluster, {_price_index_columns(_price_index_ratio(0))},
       if(brand = 'Aurvex', MAP {{'50': 90, '55': 75, '65': 64, '75': 69}}[market], NULL) AS annual_target
FROM {_period_comparison("[size_cluster]")}"""

MARKET_TOTALS = f"""
SELECT week_end, size_cluster, price_cluster, brand, outlet, {_hundredths_to_decimal("sum(d)")} AS dollars,
       {_hundredths_to_decimal("sum(u)")} AS units, count(*) AS n_lines, min(export_date) AS first_export,
       max(export_date) AS last_export
FROM {_SALES} GROUP BY ALL"""

WEEKLY_BRAND_SHARE = f"""
SELECT week_end, brand, n_lines, {_hundredths_to_decimal("d")} AS dollars, {_hundredths_to_decimal("u")} AS units,
       {round_ratio("d * 100", "market", 1)} AS dollar_share
FROM (SELECT week_end, brand, count(*) AS n_lines, sum(d) AS d, sum(u) AS u,
             sum(sum(d)) OVER (PARTITION BY week_end) AS market
      FROM {_SALES} GROUP BY week_end, brand)"""

SHARE_REPORT_HISTORY = f"""
WITH sales AS (SELECT export_date, week_end, brand, sum(d) AS d FROM {_SALES} GROUP BY ALL),
runs AS (SELECT DISTINCT export_date AS run_date, max(week_end) OVER (ORDER BY export_date) AS as_of_week FROM sales),
reports AS (
    SELECT run_date, brand, as_of_week, sum(d) FILTER (export_date <= run_date) AS known, sum(d) AS revised
    FROM runs JOIN sales ON year(week_end) = year(as_of_week) AND week_end <= as_of_week GROUP BY ALL)
SELECT run_date, brand, as_of_week, {_hundredths_to_decimal("known")} AS known_dollars, {_hundredths_to_decimal("revised")} AS final_dollars,
       {round_ratio("known * 100", "all_known", 2)} AS known_share,
       {round_ratio("revised * 100", "all_revised", 2)} AS final_share
FROM (SELECT *, sum(known) OVER run AS all_known, sum(revised) OVER run AS all_revised
      FROM reports WINDOW run AS (PARTITION BY run_date))
WHERE known IS NOT NULL"""

OUTLET_SUMMARY = f"""
SELECT time_period, outlet, coalesce(sum(units_total) FILTER (NOT isnan(units_total)), 0) AS units_total,
       arg_min(brand, row_id) AS brand, arg_min(software_service, row_id) AS software_service,
       row_number() OVER (ORDER BY avg(row_id), time_period, outlet) AS report_order
FROM (SELECT * REPLACE ({_RETAILER} AS outlet) FROM outlet_units)
WHERE time_period IS NOT NULL AND outlet IS NOT NULL
GROUP BY time_period, outlet"""

# Workbook values are stored as integers scaled by 10**12.
_SCALE_FACTOR = f"{10**12}::HUGEINT"


def _parse_cell(cell_index: int | str) -> str:
    return _parse_scaled_int(f"translate(cells[{cell_index} + 1], '$,', '')", 12)


def _first_rows(sheet: str, cell_indices: range, segment: str = "'Overall'") -> str:
    return f"""(
    SELECT workbook_id, cells[1] AS entity, {segment} AS segment,
           {", ".join(f"{_parse_cell(index)} AS c{index}" for index in cell_indices)}
    FROM report_sheets WHERE sheet = '{sheet}' AND row_no >= 5
    QUALIFY row_number() OVER (PARTITION BY workbook_id, entity, segment ORDER BY row_no) = 1)"""


_PERIOD_FIGURES = ", ".join(
    f"{_parse_cell(f'first_cell + {offset}')} / 1e12 AS {period}"
    for period, offset in (("ly", 0), ("lw", 1), ("cw", 2), ("ytd", 4))
)
REPORT_GRID_LOAD = f"""
SELECT workbook_id, sheet, row_no, measure, cells[1] AS entity, if(sheet = 'summary', 'Overall', cells[2]) AS segment,
       {_PERIOD_FIGURES}
FROM report_sheets
JOIN (VALUES ('summary', 'dollars', 2), ('summary', 'units', 8), ('summary', 'dollar_share', 14),
             ('summary', 'unit_share', 20), ('by_size', 'dollar_share', 3), ('by_size', 'unit_share', 9))
     AS blocks(sheet, measure, first_cell) USING (sheet)
WHERE row_no >= 5 AND cells[1] IS NOT NULL
QUALIFY count(coalesce(ly, lw, cw, ytd)) OVER (PARTITION BY workbook_id, sheet, row_no) > 0"""

_WEEKS = f"""(
SELECT workbook_id, (dayofyear({_parse_week_end("cells[5]")}) // 7
                     + if(list_contains(string_split(cells[7][:13], ' '), '(Dec'), 1, 0))::INTEGER AS week_no
FROM report_sheets WHERE sheet = 'summary' AND row_no = 4)"""

GRID_MOVEMENT = f"""
SELECT workbook_id, if(entity = 'Grand Total', 'Industry', entity) AS entity, week_no,
       {round_ratio("(c4 - c3) * 100", "c3", 1)} AS dollars_wow, {round_ratio("(c4 - c2) * 100", "c2", 1)} AS dollars_yoy,
       {round_ratio("(c10 - c9) * 100", "c9", 1)} AS units_wow, {round_ratio("(c10 - c8) * 100", "c8", 1)} AS units_yoy,
       {round_ratio("c16", _SCALE_FACTOR, 1)} AS dollar_share, {round_ratio("c16 - c15", _SCALE_FACTOR, 1)} AS dollar_share_wow,
       {round_ratio("c16 - c14", _SCALE_FACTOR, 1)} AS dollar_share_yoy,
       {round_ratio("c22", _SCALE_FACTOR, 1)} AS unit_share, {round_ratio("c22 - c21", _SCALE_FACTOR, 1)} AS unit_share_wow,
       {round_ratio("c22 - c20", _SCALE_FACTOR, 1)} AS unit_share_yoy
FROM {_first_rows("summary", range(2, 25))} LEFT JOIN {_WEEKS} USING (workbook_id)
WHERE entity IN ('Grand Total', {_BRANDS})"""

GRID_PREMIUM_SHARE = f"""
WITH headers AS (
    SELECT workbook_id, sheet, min(row_no) AS header_no, arg_min(cells, row_no) AS header
    FROM report_sheets WHERE sheet IN ('500+', '1000+') AND row_no > 1 AND list_count(cells) > 0 GROUP BY ALL),
brands AS (
    SELECT workbook_id, replace(sheet, '+', '$+') AS tier, cells[list_position(header, 'Brands')] AS brand,
           {_parse_cell("list_position(header, 'Dollar Share') - 1")} AS cw,
           {_parse_cell("list_position(header, 'Dollar Share LW') - 1")} AS lw,
           {_parse_cell("list_position(header, 'Dollars Share LY') - 1")} AS ly
    FROM report_sheets JOIN headers USING (workbook_id, sheet)
    WHERE row_no > header_no AND brand IN ({_BRANDS})
    QUALIFY row_number() OVER (PARTITION BY workbook_id, sheet, brand ORDER BY row_no) = 1)
SELECT workbook_id, tier, brand, {round_ratio("cw * 100", _SCALE_FACTOR, 1)} AS dollar_share,
       {round_ratio("(cw - lw) * 100", _SCALE_FACTOR, 1)} AS share_wow, {round_ratio("(cw - ly) * 100", _SCALE_FACTOR, 1)} AS share_yoy
FROM brands"""


def _format_values(*columns: str) -> str:
    formats = (
        ("%+.1f" if column.endswith(("wow", "yoy")) else "%.1f", column)
        for column in columns
    )
    return ", ".join(
        f"coalesce(if({column} = 0, '0.0', printf('{fmt}', {column})), 'n/a')"
        for fmt, column in formats
    )


def _format_sentences(
    report_key: str,
    source: str,
    topic: str,
    values: str,
    en_template: str,
    zh_template: str,
) -> str:
    week = "coalesce(week_no::VARCHAR, 'n/a')"
    return f"""
    SELECT {report_key}, entity, {topic} AS topic, unnest(['en', 'zh']) AS language,
           unnest([format('{en_template}', {week}, entity, {values}),
                   format('{zh_template}', {week}, if(entity = 'Industry', '行业', entity), {values})]) AS sentence
    FROM {source}"""


def _brief_query(
    report_key: str, growth_source: str, share_source: str, tier_source: str
) -> str:
    share_columns = (
        f"{measure}_share{suffix}"
        for measure in ("dollar", "unit")
        for suffix in ("", "_yoy", "_wow")
    )
    topics = [
        (
            growth_source,
            "'growth'",
            _format_values("dollars_yoy", "dollars_wow", "units_yoy", "units_wow"),
            "At Week {0}, {1} dollar sales YOY: {2}%, WOW: {3}%; {1} unit sales YOY: {4}%, WOW: {5}%.",
            "第{0}周{1}销售额同比: {2}%，环比: {3}%；{1}销售量同比: {4}%，环比: {5}%",
        ),
        (
            f"{share_source} WHERE entity IN ({_BRANDS})",
            "'share'",
            _format_values(*share_columns),
            "At Week {}, {} dollar share: {}%, YoY: {}, WoW: {}; Unit Share: {}%, YoY: {}, WoW: {}.",
            "第{}周{}额占有率: {}%，同比: {}，环比: {}；量占有率: {}%，同比: {}，环比: {}。",
        ),
        (
            f"{tier_source} WHERE entity IN ({_BRANDS})",
            "tier",
            "tier, " + _format_values("dollar_share", "share_yoy", "share_wow"),
            "At Week {}, {} {} Dollar share: {}%, YoY: {}, WoW: {}.",
            "第{}周{} {} 额占率: {}%，同比: {}，环比: {}。",
        ),
    ]
    return " UNION ALL ".join(_format_sentences(report_key, *topic) for topic in topics)


WEEKLY_MARKET_BRIEF = _brief_query(
    "workbook_id",
    f"({GRID_MOVEMENT})",
    f"({GRID_MOVEMENT})",
    f"(SELECT *, brand AS entity FROM ({GRID_PREMIUM_SHARE})) LEFT JOIN {_WEEKS} USING (workbook_id)",
)

_WEEK_NO = "dayofyear(week_end) // 7 AS week_no"
WEEKLY_SALES_BRIEF = _brief_query(
    "week_end",
    f"(SELECT *, {_WEEK_NO} FROM ({SALES_GROWTH}) WHERE is_industry OR entity IN ({_BRANDS}))",
    f"(SELECT *, {_WEEK_NO}, brand AS entity FROM ({SHARE_MOVEMENT}))",
    f"(SELECT *, {_WEEK_NO}, brand AS entity FROM ({PREMIUM_SHARE}))",
)

WORKBOOK_PROBLEMS = f"""
SELECT workbook_id,
       [name FOR name IN ['summary', 'by_size', '500+', '1000+'] IF name NOT IN present] AS missing_sheets,
       week_no IS NOT NULL AS has_week
FROM (SELECT workbook_id, list(DISTINCT sheet) AS present FROM report_sheets GROUP BY workbook_id)
LEFT JOIN {_WEEKS} USING (workbook_id)
WHERE len(missing_sheets) > 0 OR NOT has_week"""


def _brand_index_query(prefix: str, brand: str) -> str:
    current = ("dcw * 100", "ucw")
    return f"""(
    SELECT workbook_id, segment, {divide_half_even(*current)}::BIGINT AS {prefix}_bpi,
           {divide_half_even(*_subtract_ratios(*current, "dlw * 100", "ulw"))}::BIGINT AS {prefix}_wow,
           {divide_half_even(*_subtract_ratios(*current, "dly * 100", "uly"))}::BIGINT AS {prefix}_yoy,
           {divide_half_even("dytd * 100", "uytd")}::BIGINT AS {prefix}_ytd
    FROM shares WHERE entity = '{brand}')"""


WEEKLY_PRICE_INDEX_CHART = f"""
WITH shares(workbook_id, entity, segment, dly, dlw, dcw, dytd, uly, ulw, ucw, uytd) AS (
    SELECT workbook_id, entity, segment, c14, c15, {divide_half_even("c16 * 10", _SCALE_FACTOR)}, c18,
           c20, c21, {divide_half_even("c22 * 10", _SCALE_FACTOR)}, c24
    FROM {_first_rows("summary", range(14, 25))}
    UNION ALL
    SELECT workbook_id, entity, segment, c3, c4, c5, c7, c9, c10, c11, c13
    FROM {_first_rows("by_size", range(3, 14), "cells[2]")} WHERE segment != 'Overall')
SELECT *
FROM (SELECT workbook_id, unnest(['Overall', '50 inches', '55 inches', '65 inches', '75 inches']) AS segment,
             unnest([1, 2, 3, 4, 5]) AS row_order, unnest([67, 90, 75, 64, 69]) AS annual_target
      FROM (SELECT DISTINCT workbook_id FROM report_sheets))
LEFT JOIN {_brand_index_query("own", "Aurvex")} USING (workbook_id, segment)
LEFT JOIN {_brand_index_query("rival", "Brelio")} USING (workbook_id, segment)"""

REPORT_SHEET_CLEANUP = """
WITH used AS (SELECT * FROM report_sheets WHERE row_no > 1 AND list_count(cells) > 0),
kept AS (
    SELECT workbook_id, sheet, list_sort(list(DISTINCT place)) AS source_columns
    FROM (SELECT *, unnest(cells) AS cell, (generate_subscripts(cells, 1) - 1)::INTEGER AS place FROM used)
    WHERE cell IS NOT NULL GROUP BY ALL)
SELECT workbook_id, sheet, row_no,
       (row_number() OVER (PARTITION BY workbook_id, sheet ORDER BY row_no))::INTEGER AS row_pos,
       source_columns, [used.cells[place + 1] FOR place IN source_columns] AS cells
FROM used JOIN kept USING (workbook_id, sheet)"""

WEEKLY_BRAND_DASHBOARD = f"""
WITH growth AS (SELECT * FROM ({SALES_GROWTH}) WHERE is_industry OR entity != 'Industry'),
shares AS ({SHARE_MOVEMENT}),
figures(week_end, entity, segment, metric, figure, wow, yoy, ytd) AS (
    SELECT week_end, entity, 'Overall', 'dollars', dollars::DOUBLE, dollars_wow, dollars_yoy, NULL::DOUBLE FROM growth
    UNION ALL SELECT week_end, entity, 'Overall', 'units', units, units_wow, units_yoy, NULL FROM growth
    UNION ALL SELECT week_end, brand, 'Overall', 'dollar_share', COLUMNS('dollar_share'), NULL FROM shares
    UNION ALL SELECT week_end, brand, 'Overall', 'unit_share', COLUMNS('unit_share'), NULL FROM shares
    UNION ALL SELECT week_end, brand, tier, 'dollar_share', COLUMNS('share'), NULL FROM ({PREMIUM_SHARE})
    UNION ALL SELECT week_end, brand, 'Overall', 'bpi', COLUMNS('bpi') FROM ({BRAND_PRICE_INDEX})
    UNION ALL SELECT week_end, brand, size_cluster, 'bpi', COLUMNS('bpi') FROM ({SIZE_PRICE_INDEX})),
cells(segment, metric, target) AS (VALUES
    ('Overall', 'dollars', NULL), ('Overall', 'units', NULL), ('Overall', 'dollar_share', NULL),
    ('Overall', 'unit_share', NULL), ('500$+', 'dollar_share', NULL), ('1000$+', 'dollar_share', NULL),
    ('Overall', 'bpi', 67), ('50', 'bpi', 90), ('55', 'bpi', 75), ('65', 'bpi', 64), ('75', 'bpi', 69)),
layout AS (
    SELECT (SELECT max(week_end) FROM growth WHERE week_end <= '2023-07-18') AS week_end,
           unnest([{_BRANDS}, 'Industry']) AS entity, * FROM cells)
SELECT week_end, entity, segment, metric, figure, wow, yoy, ytd, if(entity = 'Aurvex', target, NULL) AS annual_target
FROM layout LEFT JOIN figures USING (week_end, entity, segment, metric)
WHERE week_end IS NOT NULL AND (entity != 'Industry' OR metric IN ('dollars', 'units'))"""
