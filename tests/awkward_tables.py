"""Generate small random tables that cover edge cases. All names, posts and addresses are synthetic.

Values are sampled from small pools so that ties, duplicates, zero sums and rounding midpoints are common.
"""

import random
from collections.abc import Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "cr\r",
    "a\\b\\",
    "Émile",
    "#hash",
    "null",
]
BRANDS = [
    "Aurvex",
    "Aurvex",
    "Brelio",
    "Brelio",
    "Cyndor",
    "Gavrix",
    "AURVEX",
    "Industry",
]


def write_parquet(path: Path | str, name: str, records: list[dict]) -> str:
    """Write records to a single Parquet file with a raw table's schema. Missing columns are null."""
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            records,
            pa.schema([(c, _ARROW_TYPES[data_type]) for c, data_type in fields]),
        ),
        path,
    )
    return str(path)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def write_tables(data_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every raw table to `data_dir`. Tables not provided are written empty."""
    for name in SCHEMAS:
        write_parquet(table_path(str(data_dir), name), name, tables.get(name, []))
    return str(data_dir)


def write_edge_case_tables(data_dir: Path, seed: int) -> str:
    generator = _TableGenerator(seed)
    return write_tables(
        data_dir, {name: getattr(generator, name)() for name in SCHEMAS}
    )


def week_label(week_end: date) -> str:
    return " - ".join(
        f"{day:%b} {day.day} {day.year}" for day in (week_end - timedelta(6), week_end)
    )


class _TableGenerator(random.Random):
    """Random record generator with one method per raw table."""

    def rows(
        self,
        n_rows: int,
        id_column: str | None = None,
        nulls: float = 0.03,
        **pools: list,
    ) -> list[dict]:
        """Sample rows from the value pools, add 10% duplicates, and fill `id_column` with shuffled, non-contiguous IDs."""
        rows = [
            {
                name: None if self.random() < nulls else self.choice(pool)
                for name, pool in pools.items()
            }
            for _ in range(n_rows)
        ]
        rows += [dict(row) for row in self.sample(rows, n_rows // 10)]
        if id_column:
            for row, row_id in zip(
                rows, self.sample(range(1, 2 * len(rows)), len(rows))
            ):
                row[id_column] = row_id
        return rows

    def pos_weekly(self) -> list[dict]:
        weeks = [
            date(2023, 2, 4) - timedelta(weeks=offset)
            for offset in (0, 1, 2, 3, 4, 5, 9, 52, 53, 55, 57)
        ]
        labels = [
            *map(week_label, weeks * 4),
            "x -Feb 4 2023 ",
            "a - Feb 30 2023",
            "Total",
            "a - b - Feb 4 2023",
        ]
        amounts = [
            "$100",
            "$200 ",
            "300",
            "$500",
            "$1,100",
            "($100)",
            "-200",
            "0",
            "12.5",
        ] * 4
        rows = self.rows(
            500,
            "line_id",
            0.01,
            time_period=labels,
            size_cluster=["24", "50", "55", "58", "55-58", "65", ">75"],
            quantum_dot=["yes"],
            tv_series=["Série™ – 1"] * 9 + EDGE_CASE_STRINGS,
            brand=BRANDS,
            outlet=["Remaining Retail", "Martovia", "martovia.example", "€ Shop, Inc."],
            price_cluster=[
                "<200$",
                "<500$",
                "500$-700$",
                "1000$-1500$",
                "2500$+",
                "2000$+",
                "500$+",
                "Total",
            ],
            software_service=["os"],
            dollars=[
                *amounts,
                "",
                "n/a",
                "1.234",
                "$-",
                "1e3",
                "+5",
                "1234567890123",
                "5\n",
            ],
            units=["1", "1", "2", "3", "5", "(1)", "-2", "0", "0.5"] * 4 + ["2 pcs"],
        )
        export_dates = [
            date(2022, 2, 1),
            date(2023, 1, 3),
            date(2023, 1, 17),
            date(2023, 2, 7),
            date(2023, 3, 7),
        ]
        for row in rows:
            start_index = 2 * sum(
                part in (row["time_period"] or "") for part in ("2023", "Feb 4 2023")
            )
            row["export_date"] = self.choice(export_dates[min(start_index, 3) :])
        return rows

    def report_sheets(self) -> list[dict]:
        metric_values = [
            "8",
            "16",
            "12.5",
            "10.25",
            "10.35",
            "$1,000",
            "0",
            "-4",
            "0.04",
            "0.1235",
            "40",
        ] * 3
        metric_values += ["-", "#DIV/0!", None, " 8", "1.", ""]
        brand_names = [
            *BRANDS,
            "Grand Total",
            "Grand Total",
            None,
            *EDGE_CASE_STRINGS[:4],
        ]
        sizes = ["50 inches", "55 inches", "75 inches", "43 inches", "Overall", None]
        labels = [
            week_label(date(2023, 7, 22)),
            week_label(date(2020, 1, 4)),
            "Total",
            None,
        ]
        ytd_labels = [
            "YTD 2020 (Dec 29 2019 - Aug 1 2020)",
            "YTD 2023 (Jan 1 2023",
            "YTD 20 (December",
            None,
        ]

        def make_data_row(*leading_pools: list) -> list:
            cells = [self.choice(pool) for pool in leading_pools] + self.choices(
                metric_values, k=24
            )
            return cells[: self.choice([0, 1, 6, 25, 25, 25, 25, 25])]

        def make_tier_sheet() -> list[list]:
            column_names = [
                "Brands",
                "Dollar Share",
                "Dollar Share LW",
                "Dollars Share LY",
                "Dollar Share",
                None,
            ]
            header = self.sample(column_names, self.choice([4, 6, 6]))
            body = [
                [
                    self.choice(
                        brand_names if name in ("Brands", None) else metric_values
                    )
                    for name in header
                ]
                for _ in range(7)
            ]
            return [
                ["Brands", "Aurvex"],
                *self.choice([[], [[]], [[None, None]]]),
                header,
                *body,
                ["Aurvex"],
            ]

        rows = []
        for workbook_id in range(1, 16):
            label_row = [
                "Brand",
                None,
                None,
                None,
                self.choice(labels),
                None,
                self.choice(ytd_labels),
            ]
            sheets = {
                "summary": [
                    ["Title"],
                    [],
                    make_data_row(["Aurvex"]),
                    label_row,
                    *(make_data_row(brand_names) for _ in range(14)),
                ],
                "by_size": [
                    ["Title"],
                    [],
                    [],
                    make_data_row(["Aurvex"]),
                    *(make_data_row(brand_names, sizes) for _ in range(25)),
                ],
                "500+": make_tier_sheet(),
                "1000+": make_tier_sheet(),
                "notes/2 %": [make_data_row(brand_names) for _ in range(6)],
            }
            rows += [
                {
                    "workbook_id": workbook_id,
                    "sheet": sheet,
                    "row_no": row_no,
                    "cells": cells,
                }
                for sheet, sheet_rows in sheets.items()
                if self.random()
                < (0.9 if workbook_id > 1 else sheet.startswith("notes"))
                for row_no, cells in enumerate(sheet_rows, 1)
                if self.random() < 0.95
            ]
        return self.sample(rows, len(rows))

    def outlet_units(self) -> list[dict]:
        return self.rows(
            120,
            "row_id",
            0.15,
            time_period=["week 1", "week 2", "Week 2", ""],
            outlet=[
                "Martovia",
                "martovia.example",
                "Martovia.example",
                *EDGE_CASE_STRINGS,
            ],
            units_total=[1.0, 2.5, -3.0, 0.0, float("nan")],
            brand=[*BRANDS, *EDGE_CASE_STRINGS],
            software_service=["os", "other os", ""],
        )

    def page(self, channel: str) -> str:
        """Generate HTML with product tiles that are nested, unclosed, incomplete, or inside scripts and comments."""

        def make_element(tag: str, classes: str, *contents: str) -> str:
            name = self.choice([tag, tag, tag.upper()])
            attr_template = self.choice(
                ['class="{}"'] * 6
                + ["class='{}'", "id=a/b title='1>0' CLASS = '{}' hidden"]
            )
            classes = self.choice(
                [classes] * 12 + [f"big {classes}", f"{classes}-note"]
            )
            end_tag = self.choice([f"</{name}>"] * 12 + ["", f"</i></{tag} >"])
            return self.choice(
                [
                    f"<{name} {attr_template.format(classes)}>{self.choice(contents)}{end_tag}"
                ]
                * 9
                + [""]
            )

        def make_tile() -> str:
            prices = [
                "$1,299.99",
                "&#36;400",
                "<b>$4</b>00",
                " $500.5\n",
                "$425",
                "0",
                "12.500",
                "9" * 17,
                "Members",
            ]
            if channel == "Voltiqua":
                fields = [
                    make_element(
                        "span",
                        "sku-value",
                        "65A1",
                        "\n55B2 ",
                        "<b>65</b>C3",
                        "65a1",
                        "",
                    ),
                    make_element(
                        "span",
                        "sr-only",
                        *(f"Your price is {price} today" for price in prices),
                    ),
                    make_element(
                        "div",
                        "fulfillment-fulfillment-summary",
                        "<div>Sold Out</div>",
                        "Today",
                        "a < b",
                        "Now",
                    ),
                    self.choice(
                        [
                            "",
                            "<br/>",
                            "<div/>",
                            make_element("div", "pricing-price__sale-message", ""),
                        ]
                    ),
                ]
                return make_element(
                    "li",
                    "sku-item",
                    "<ul><li>Wi-Fi &amp; apps</li></ul>" + "".join(fields),
                )
            titles = [
                "TV 65&quot; - A1 Series 4K",
                '<a>TV 55" B2</a>',
                'C3 65"',
                '65" C3',
                '65" only',
                "A1 B2",
            ]
            fields = [
                make_element("span", "description", *titles),
                make_element("div", "price", *prices),
                make_element(
                    "p",
                    "stock_status_msg",
                    "<span>Delivery</span> Available",
                    "Delivery Available",
                    "Gone",
                ),
            ]
            image_html = "<div><img src=x><p>Note</div>"
            return make_element(
                "div",
                "col-xs-6 col-lg-4 col-xl-3 product",
                image_html + "".join(fields),
            )

        count_labels = [
            "1-18 of 40",
            "1-18 of <b>19</b>",
            "none of 0",
            "1-18 of 1,000",
            "Nothing",
            "",
        ]
        count_html = make_element(
            "div",
            "left-side" if channel == "Voltiqua" else "wide results",
            *count_labels,
        )
        hidden_html = f"<script>let tile = `{make_tile()}`;</script><!-- {make_tile()} --><STYLE>a > b {{}}</STYLE>"
        return f"<!DOCTYPE html><html>{hidden_html}{count_html}<main>{''.join(make_tile() for _ in range(6))}</main><p>End</html>"

    def listing_pages(self) -> list[dict]:
        rows = self.rows(
            90,
            "page_id",
            0,
            area_id=[1, 2],
            crawl_date=[date(2023, 1, 2), date(2023, 1, 14), date(2023, 1, 30)],
            channel=["Voltiqua", "Bulkhaven"] * 6 + ["Elsewhere"],
            brand=["Aurvex", "Brelio", "Cyndor"],
            page_no=[1, 1, 2, 4],
        )
        for row in rows:
            row["html"] = self.choice(
                [self.page(row["channel"])] * 9 + [None, "", "<html>Access denied <b"]
            )
        empty_crawl_page = {**rows[0], "page_id": 0, "area_id": 3, "html": None}
        return [*rows, empty_crawl_page]

    def watchlist(self) -> list[dict]:
        return self.rows(
            40,
            "ordinal",
            channel=["Voltiqua", "Bulkhaven"] * 5 + ["Elsewhere"],
            brand=["Aurvex", "Brelio", "Cyndor"],
            model=["65A1", "55B2", "65C3"] * 3 + ["55b2 ", "99Z9", ""],
            category=["LED"] * 5 + ['Mini "LED"'],
            model_year=[2022, 2023],
            series=EDGE_CASE_STRINGS,
            size_inch=[65, 65, 65, 85],
        )

    def product_returns(self) -> list[dict]:
        return self.rows(
            200,
            "row_id",
            0.06,
            week_end=[date(2023, 1, 7) + timedelta(weeks=week) for week in range(6)],
            product=["TV"] * 20 + ["tv", *EDGE_CASE_STRINGS],
            outlet=["Martovia", "Voltiqua"],
            batch_code=["B1", "B2", "B3"],
            install_support=[True, False],
            on_promotion=[True, False, False],
            home_delivery=[True] * 9 + [False],
            units_returned=[0, -1, -7, -49, -50, -51, -90, 4],
            units_sold=[0, 30, 400, 900, -5],
        )

    def gazetteer(self) -> list[dict]:
        local_entries = self.rows(
            22,
            subreddit=[f"Town_{i}" for i in range(14)],
            place_name=["Ashby", "ashby", "Brook", "Cliff", "Dale", "Éden", "null"],
            state_name=["North", "South", "West"] * 4 + ["null"],
            is_city=["1", " 1", "1.0", "01", "0", "yes", "+1"],
            is_district=["0", "1", "1e0"],
            is_state=["0"] * 9 + ["1"],
        )
        state_entries = [
            {"subreddit": community, "state_name": state, "is_state": "1"}
            for community, state in [
                ("NORTH", "North"),
                ("south", "South"),
                ("north", "West"),
                ("west", "West"),
            ]
        ]
        entries = local_entries + state_entries
        return [
            {**entry, "ordinal": 2 * i}
            for i, entry in enumerate(self.sample(entries, len(entries)))
        ]

    def community_posts(self) -> list[dict]:
        communities = [
            *(f"Town_{i}" for i in range(14)),
            *["north", "south", "west"] * 3,
        ]
        communities += [*(f"hobby{i}" for i in range(30)), "_Odd näme+50%"]
        timestamps = ["2020-11-03 23:59:59", "2019-05-01 10:00:00"] * 15 + [
            "2020-11-04 00:00:00",
            "2020-02-30 10:00:00",
        ]
        rows = self.rows(
            1200,
            author=[
                *(f"user{i}" for i in range(300)),
                "User1",
                "[deleted]",
                "author",
                *EDGE_CASE_STRINGS,
            ],
            subreddit_id=["t5_a", "t5_b", "t5_B"],
            utc_datetime_str=[
                *timestamps,
                "2020-01-01",
                "2020-01-01T10:00:00",
                " 2020-01-01 10:00:00",
                "",
            ],
        )
        for row in rows:
            community = self.choice(communities)
            row["subreddit"] = self.choice(
                [community, community.upper()] * 10 + ["other", None]
            )
            suffix = self.choice(
                ["_comments.csv", "_submissions.csv"] * 9 + ["_comments.csv.bak"]
            )
            row["file_name"] = community + suffix
            row["has_time"] = self.random() < 0.9
        return rows + [
            {**row, "subreddit_id": self.choice(["t5_a", "t5_c"])}
            for row in self.choices(rows[:60], k=90)
        ]

    def news_sites(self) -> list[dict]:
        return self.rows(
            12,
            nulls=0.08,
            site_domain=[
                "a.example",
                "b.example",
                "www.c.example",
                "C.example ",
                "d.example",
                "",
            ],
            site_name=EDGE_CASE_STRINGS,
            leaning=["left", "center", "right", "Left"],
            credibility=["high", "high", "mixed", "low"],
        )

    def forum_comments(self) -> list[dict]:
        links = [
            "https://a.example/x",
            "http://b.example?q=1",
            "https://www.c.example/y#top",
            "http://d.example",
        ]
        links += [
            "https://WWW.A.example:80/z",
            "http://c.example.",
            "[http://a.example/x](http://a.example/x)",
        ]
        words = [
            *links,
            "HTTP://a.example",
            "http://()",
            "http:///x",
            "Fake",
            "fake",
            "news",
            "新闻 İK",
            *EDGE_CASE_STRINGS * 2,
        ]
        ids = [f"c{i}" for i in range(150)]
        rows = self.rows(
            len(ids),
            author=[*(f"user{i}" for i in range(40)), "[deleted]"],
            author_fullname=EDGE_CASE_STRINGS,
            score=[1, -2, 30],
            subreddit=["north", "North", "hobby1"],
            subreddit_id=["t5_a"],
        )[: len(ids)]
        for i, row in enumerate(rows):
            # Generate mostly long reply chains; a randomly chosen parent occasionally creates a cycle.
            parent_ids = (
                [f"t1_{ids[i - 1]}"] * 12
                + [f"t1_{self.choice(ids)}"] * 4
                + ["t3_c0", "t1_gone", None]
            )
            row["comment_id"], row["parent_id"] = ids[i], self.choice(parent_ids)
            row["body"] = self.choice(
                [" ".join(self.choices(words, k=4))] * 15 + [None, ""]
            )
            row["created_utc"] = datetime(2022, 11, 1, 23, 59, 59) + timedelta(
                days=self.randrange(35)
            )
        for child, parent in [(0, 0), (10, 14), (11, 10), (12, 11), (13, 12), (14, 13)]:
            rows[child].update(
                parent_id=f"t1_{ids[parent]}",
                body=" ".join(links) if child % 2 == 0 else "plain",
            )
        return rows + self.choices(rows, k=30)

    def property_transfers(self) -> list[dict]:
        rows = self.rows(
            260,
            "line_id",
            0.02,
            price=[1, 90_000, 150_000, 150_000, 400_000, 9_000_000],
            transfer_date=[
                datetime(year, month, 28, microsecond=month - 1)
                for year in (2018, 2020, 2021, 2022)
                for month in (1, 12)
            ],
            postcode=["AB1 2CD", "AB1 9ZZ", "AB2", "ab1 2CD", " AB1", ""],
            property_type=["F", "T", "S", "f", "D ", ""],
            old_new=["N"],
            tenure=["F", "L"],
            paon=EDGE_CASE_STRINGS,
            street=EDGE_CASE_STRINGS,
            town_city=["LONDON"] * 5
            + [
                "LEEDS",
                "LEEDS",
                "MANCHESTER",
                "LIVERPOOL",
                "London",
                "LEEDS ",
                "YORK",
                "",
            ],
        )
        for row in rows:
            row["release_month"] = date(2023, self.choice([4, 4, 4, 5, 7]), 1)
            row["transaction_id"] = f"{{T{self.randrange(120)}}}"
            row["record_status"] = self.choice(["A", "A", "C", "D", "d"])
        return rows

    def model_runs(self) -> list[dict]:
        metric_values = [10.0, 15.0, 30.0, 0.0] * 3 + [
            float("nan"),
            float("inf"),
            float("-inf"),
        ]
        return self.rows(
            200,
            "run_id",
            0.05,
            location_name=["London", "Non_London", "Non_London"],
            dataset_size=["10%", "25%", "50%"],
            model=["Linear Regression", "Random/Forest=1"] * 5 + [""],
            rmse=metric_values,
            duration_s=metric_values,
            cluster_label=["solo", "pool2", "pool4", "pool6", "trial"],
        )
