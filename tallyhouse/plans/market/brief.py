"""Weekly market brief: renders growth and share metrics as English and Chinese sentences."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    struct,
)

from tallyhouse.functions import display
from tallyhouse.functions.parsing import recode
from tallyhouse.functions.weeks import brief_week
from tallyhouse.operators.rows import union_all
from tallyhouse.plans.market import trends
from tallyhouse.plans.market.sales import weekly_totals
from tallyhouse.plans.market.settings import BRANDS, INDUSTRY
from tallyhouse.plans.market.workbooks import (
    compute_summary_movement,
    compute_tier_movement,
    with_week_no,
)
from tallyhouse.sources.scratch import materialize

MISSING = "n/a"

# Sentence templates. The format arguments are the week, the entity and then the topic's values in order.
TEMPLATES = {
    "growth": {
        "en": "At Week %s, %s dollar sales YOY: %s%%, WOW: %s%%; %2$s unit sales YOY: %s%%, WOW: %s%%.",
        "zh": "第%s周%s销售额同比: %s%%，环比: %s%%；%2$s销售量同比: %s%%，环比: %s%%",
    },
    "share": {
        "en": "At Week %s, %s dollar share: %s%%, YoY: %s, WoW: %s; Unit Share: %s%%, YoY: %s, WoW: %s.",
        "zh": "第%s周%s额占有率: %s%%，同比: %s，环比: %s；量占有率: %s%%，同比: %s，环比: %s。",
    },
    "tier": {
        "en": "At Week %s, %s %s Dollar share: %s%%, YoY: %s, WoW: %s.",
        "zh": "第%s周%s %s 额占率: %s%%，同比: %s，环比: %s。",
    },
}
ENTITY_NAMES = {"en": {}, "zh": {INDUSTRY: "行业"}}


def build_workbook_brief(
    sheets: DataFrame, brands: Sequence[str] = BRANDS
) -> DataFrame:
    """Build one sentence per workbook, entity, topic and language. Topics are growth, share and each tier."""
    movement = with_week_no(compute_summary_movement(sheets, brands), sheets)
    tiers = with_week_no(
        compute_tier_movement(sheets, brands).withColumnRenamed("brand", "entity"),
        sheets,
    )
    return render_brief(movement, tiers)


def build_sales_brief(lines: DataFrame, brands: Sequence[str] = BRANDS) -> DataFrame:
    """Build the brief for every week directly from the sales lines, without requiring a workbook."""
    totals = materialize(
        weekly_totals(lines, "price_cluster", "brand"), "weekly-totals"
    )
    is_reported = col("entity").isin(*brands)
    shares, tiers = (
        metrics.withColumnRenamed("brand", "entity").filter(is_reported)
        for metrics in (
            trends.compute_share_movement(totals),
            trends.premium_share(totals),
        )
    )
    growth = trends.compute_sales_growth(totals).filter(
        col("is_industry") | is_reported
    )
    movement = growth.join(shares, ["week_end", "entity"], "left")
    return render_brief(
        *(df.withColumn("week_no", brief_week("week_end")) for df in (movement, tiers)),
        "week_end"
    )


def render_brief(
    movement: DataFrame, tiers: DataFrame, report_key: str = "workbook_id"
) -> DataFrame:
    """Render two metric tables as sentences. Both must be keyed by `report_key` and `entity` and have `week_no`."""
    growth = _format_changes("dollars_yoy", "dollars_wow", "units_yoy", "units_wow")
    share = [
        *_format_level_and_changes(
            "dollar_share", "dollar_share_yoy", "dollar_share_wow"
        ),
        *_format_level_and_changes("unit_share", "unit_share_yoy", "unit_share_wow"),
    ]
    tier = [
        col("tier"),
        *_format_level_and_changes("dollar_share", "share_yoy", "share_wow"),
    ]
    overall = [
        *_format_sentences("growth", lit("growth"), growth),
        *_format_sentences("share", lit("share"), share),
    ]
    return union_all(
        [
            movement.select(report_key, "entity", inline(array(*overall))),
            tiers.select(
                report_key,
                "entity",
                inline(array(*_format_sentences("tier", col("tier"), tier))),
            ),
        ]
    ).filter((col("topic") != "share") | (col("entity") != INDUSTRY))


def _format_changes(*change_cols: str) -> list[Column]:
    return [display.format_signed(col(name), 1) for name in change_cols]


def _format_level_and_changes(level_col: str, *change_cols: str) -> list[Column]:
    return [display.format_fixed(col(level_col), 1), *_format_changes(*change_cols)]


def _format_sentences(
    template_key: str, topic: Column, values: Sequence[Column]
) -> list[Column]:
    week, *values = (
        coalesce(text, lit(MISSING))
        for text in (col("week_no").cast("string"), *values)
    )
    return [
        struct(
            topic.alias("topic"),
            lit(language).alias("language"),
            format_string(
                template, week, recode("entity", ENTITY_NAMES[language]), *values
            ).alias("sentence"),
        )
        for language, template in TEMPLATES[template_key].items()
    ]
